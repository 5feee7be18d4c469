-- Grant rows that repeat, name an unknown dataset, or carry an irregular permission.
WITH counted AS (
  SELECT group_name, dataset_id, permission, granted_at, count(*) AS n
  FROM group_grants GROUP BY ALL
)
SELECT DISTINCT group_name, dataset_id, permission, issue FROM (
  SELECT group_name, dataset_id, permission, 'duplicate' AS issue FROM counted WHERE n > 1
  UNION ALL
  SELECT group_name, dataset_id, permission, 'unknown_dataset' FROM counted
   WHERE dataset_id NOT IN (SELECT dataset_id FROM datasets)
  UNION ALL
  SELECT group_name, dataset_id, permission, 'bad_permission' FROM counted
   WHERE permission IS NULL OR permission NOT IN ('read', 'write', 'admin')
)
