-- Records of the earliest 'Performer credits' dataset labelled by trimmed performer code, SQL matches flagged.
WITH d0 AS (
  SELECT dataset_id FROM datasets WHERE dataset_name = 'Performer credits' ORDER BY created_at, dataset_id LIMIT 1
)
SELECT record_id, coalesce(trim(actor_code), '') AS label, actor_code,
       CASE WHEN actor_code = 'pa4242001' THEN true END AS updated
FROM film_credits WHERE dataset_id IN (SELECT dataset_id FROM d0)
