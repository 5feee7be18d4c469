-- Label changes made by valid messages, in submitted order per record, with the label before each.
WITH m AS (
  SELECT DISTINCT ON (update_id) * FROM record_updates
  WHERE record_id IN (SELECT record_id FROM film_credits)
    AND TRY_CAST(changes AS JSON) IS NOT NULL AND json_type(TRY_CAST(changes AS JSON)) = 'OBJECT'
),
r AS (
  SELECT update_id, record_id, submitted_at, new_label,
         lag(new_label) OVER (PARTITION BY record_id ORDER BY submitted_at, update_id) AS prev,
         row_number() OVER (PARTITION BY record_id ORDER BY submitted_at, update_id) AS n
  FROM m WHERE new_label IS NOT NULL
)
SELECT r.update_id, r.record_id, r.submitted_at,
       CASE WHEN r.n = 1 THEN f.security_label ELSE r.prev END AS old_label, r.new_label
FROM r JOIN film_credits f ON f.record_id = r.record_id
