-- Requests and distinct datasets per principal, kind and calendar month.
SELECT principal_id, kind, CAST(date_trunc('month', requested_at) AS DATE) AS month,
       count(*)::BIGINT AS requests, count(DISTINCT dataset_id)::BIGINT AS datasets
FROM query_requests GROUP BY ALL
