-- Each principal's requests split into sessions by gaps of 30 minutes or more.
WITH g AS (
  SELECT principal_id, requested_at,
         CASE WHEN lag(requested_at) OVER (PARTITION BY principal_id ORDER BY requested_at) IS NULL
                OR requested_at - lag(requested_at) OVER (PARTITION BY principal_id ORDER BY requested_at) >= INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS starts
  FROM query_requests
), s AS (
  SELECT *, sum(starts) OVER (PARTITION BY principal_id ORDER BY requested_at ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT principal_id, min(requested_at) AS session_start, max(requested_at) + INTERVAL 30 MINUTE AS session_end,
       count(*)::BIGINT AS requests
FROM s GROUP BY principal_id, sid
