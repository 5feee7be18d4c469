-- Per workspace: datasets, records of its datasets, principals and active principals.
WITH w AS (SELECT workspace_id FROM datasets UNION SELECT workspace_id FROM principals),
rec AS (
  SELECT dataset_id, count(*) AS n FROM (SELECT dataset_id FROM film_credits UNION ALL SELECT dataset_id FROM pet_records) GROUP BY 1
)
SELECT w.workspace_id,
  (SELECT count(*) FROM datasets d WHERE d.workspace_id = w.workspace_id)::BIGINT AS datasets,
  coalesce((SELECT sum(r.n) FROM datasets d JOIN rec r ON r.dataset_id = d.dataset_id WHERE d.workspace_id = w.workspace_id), 0)::BIGINT AS records,
  (SELECT count(*) FROM principals p WHERE p.workspace_id = w.workspace_id)::BIGINT AS principals,
  (SELECT count(*) FROM principals p WHERE p.workspace_id = w.workspace_id AND p.revoked_at IS NULL)::BIGINT AS active_principals
FROM w
