-- Requests whose principal was unknown, revoked or without a grant when it asked.
WITH judged AS (
  SELECT q.request_id, q.principal_id, q.dataset_id,
         CASE WHEN p.principal_id IS NULL THEN 'unknown'
              WHEN p.revoked_at <= q.requested_at THEN 'revoked'
              WHEN NOT EXISTS (
                SELECT 1 FROM group_grants g
                WHERE g.dataset_id = q.dataset_id AND g.granted_at <= q.requested_at
                  AND lower(trim(g.permission)) IN ('read', 'write', 'admin')
                  AND list_contains(p.group_names, g.group_name)) THEN 'no_grant' END AS reason
  FROM query_requests q LEFT JOIN principals p ON p.principal_id = q.principal_id
)
SELECT request_id, principal_id, dataset_id, reason FROM judged WHERE reason IS NOT NULL
