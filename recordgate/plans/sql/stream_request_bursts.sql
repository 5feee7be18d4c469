-- Principals with two or more requests in one-hour windows starting every 15 minutes.
WITH w AS (
  SELECT principal_id,
         time_bucket(INTERVAL 15 MINUTE, requested_at) - k * INTERVAL 15 MINUTE AS window_start
  FROM query_requests, range(0, 4) AS r(k)
)
SELECT principal_id, window_start, count(*)::BIGINT AS requests
FROM w GROUP BY ALL HAVING count(*) >= 2
