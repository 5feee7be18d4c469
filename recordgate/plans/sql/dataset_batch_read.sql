-- Batches of 100,000 records per dataset in record id order, with their sizes and ends.
WITH numbered AS (
  SELECT dataset_id, record_id,
         (row_number() OVER (PARTITION BY dataset_id ORDER BY record_id) - 1) // 100000 AS batch_no
  FROM film_credits
)
SELECT dataset_id, batch_no::BIGINT AS batch_no, count(*)::BIGINT AS records, (count(*) * 7)::BIGINT AS cells,
       min(record_id) AS first_record_id, max(record_id) AS last_record_id
FROM numbered GROUP BY ALL
