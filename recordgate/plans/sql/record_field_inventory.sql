-- Fields set by valid change messages, the type that holds all their values, and whether they are new.
WITH m AS (
  SELECT DISTINCT ON (update_id) update_id, CAST(changes AS JSON) AS j FROM record_updates
  WHERE record_id IN (SELECT record_id FROM film_credits)
    AND TRY_CAST(changes AS JSON) IS NOT NULL AND json_type(TRY_CAST(changes AS JSON)) = 'OBJECT'
),
kv AS (
  SELECT update_id, k AS field, json_type(j, '$."' || k || '"') AS t FROM m, unnest(json_keys(j)) AS u(k)
),
typed AS (
  SELECT update_id, field,
         CASE WHEN t IN ('BIGINT', 'UBIGINT') THEN 'bigint' WHEN t = 'DOUBLE' THEN 'double'
              WHEN t = 'BOOLEAN' THEN 'boolean' WHEN t = 'NULL' THEN NULL ELSE 'string' END AS vt
  FROM kv
)
SELECT field,
       CASE WHEN count(DISTINCT vt) = 0 THEN 'void'
            WHEN count(DISTINCT vt) = 1 THEN min(vt)
            WHEN bool_and(vt IS NULL OR vt IN ('bigint', 'double')) THEN 'double'
            ELSE 'string' END AS spark_type,
       count(DISTINCT update_id)::BIGINT AS messages,
       field NOT IN ('actor', 'actor_code', 'film', 'year', 'votes', 'rating', 'film_code') AS is_new
FROM typed GROUP BY field
