-- Search terms with at least 5% of search requests (exact counts).
WITH t AS (SELECT lower(trim(expression)) AS term FROM query_requests WHERE kind = 'search')
SELECT term, count(*)::BIGINT AS approx_requests FROM t GROUP BY term
HAVING count(*) >= 0.05 * (SELECT count(*) FROM t)
