-- Change messages that cannot be applied, with the first reason that applies.
WITH m AS (SELECT DISTINCT ON (update_id) * FROM record_updates),
r AS (
  SELECT update_id,
         CASE WHEN record_id IS NULL THEN 'null_id'
              WHEN record_id NOT IN (SELECT record_id FROM film_credits) THEN 'unknown_id'
              WHEN TRY_CAST(changes AS JSON) IS NULL OR json_type(TRY_CAST(changes AS JSON)) <> 'OBJECT' THEN 'bad_json'
         END AS reason
  FROM m
)
SELECT update_id, reason FROM r WHERE reason IS NOT NULL
