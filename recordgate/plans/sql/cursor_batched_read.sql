-- Visible records of the earliest 'Performer credits' dataset, numbered into batches of 100,000 by record id.
WITH d0 AS (
  SELECT dataset_id FROM datasets WHERE dataset_name = 'Performer credits' ORDER BY created_at, dataset_id LIMIT 1
),
parsed AS (
  SELECT f.*, list_transform(string_split(trim(security_label), '|'),
                             lambda c: list_transform(string_split(c, '&'), lambda a: trim(a))) AS clauses
  FROM film_credits f WHERE dataset_id IN (SELECT dataset_id FROM d0) AND record_id > ''
),
vis AS (
  SELECT * FROM parsed
  WHERE security_label IS NOT NULL
    AND (trim(security_label) = ''
         OR (NOT list_bool_or(list_transform(clauses, lambda c: list_bool_or(list_transform(c, lambda a: a = '' OR regexp_matches(a, '[()]')))))
             AND list_bool_or(list_transform(clauses, lambda c: list_bool_and(list_transform(c, lambda a: list_contains(['pa4242001', 'pa4242002', 'RESTRICTED'], a)))))))
)
SELECT record_id, ((row_number() OVER (ORDER BY record_id) - 1) // 100000)::BIGINT AS batch_no,
       actor, actor_code, film, year, votes, rating, film_code
FROM vis
