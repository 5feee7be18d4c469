-- Datasets each active principal reaches through exact group names, with normalised permission.
SELECT DISTINCT p.principal_id, g.dataset_id, lower(trim(g.permission)) AS permission
FROM principals p, unnest(coalesce(p.group_names, [])) AS u(group_name)
JOIN group_grants g ON g.group_name = u.group_name
WHERE p.revoked_at IS NULL
  AND lower(trim(g.permission)) IN ('read', 'write', 'admin')
  AND g.dataset_id IN (SELECT dataset_id FROM datasets)
