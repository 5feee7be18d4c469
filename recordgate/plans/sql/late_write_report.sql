-- Records written earlier than a record with a smaller id in the same table, with the lag in seconds.
WITH c AS (
  SELECT record_id, dataset_id, written_at,
         max(written_at) OVER (ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM film_credits
), p AS (
  SELECT record_id, dataset_id, written_at,
         max(written_at) OVER (ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM pet_records
)
SELECT record_id, dataset_id, written_at, floor((epoch_us(before) - epoch_us(written_at)) / 1000000)::BIGINT AS lateness_seconds
FROM (SELECT * FROM c UNION ALL SELECT * FROM p) WHERE before > written_at
