-- Per catalogue dataset: records, cells, first and last write.
WITH r AS (
  SELECT dataset_id, written_at, 7 AS fields FROM film_credits
  UNION ALL SELECT dataset_id, written_at, 4 FROM pet_records
), agg AS (
  SELECT dataset_id, count(*) AS records, sum(fields) AS cells, min(written_at) AS first_written_at, max(written_at) AS last_written_at
  FROM r GROUP BY dataset_id
)
SELECT d.dataset_id, d.dataset_name, coalesce(a.records, 0)::BIGINT AS records, coalesce(a.cells, 0)::BIGINT AS cells,
       a.first_written_at, a.last_written_at
FROM datasets d LEFT JOIN agg a ON a.dataset_id = d.dataset_id
