-- Per normalised search term: requests and distinct principals.
SELECT lower(trim(expression)) AS term, count(*)::BIGINT AS requests, count(DISTINCT principal_id)::BIGINT AS principals
FROM query_requests WHERE kind = 'search' GROUP BY 1
