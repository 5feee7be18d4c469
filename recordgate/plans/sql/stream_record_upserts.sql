-- Records changed by at least one valid message, with merged values and the last applied message.
WITH m AS (
  SELECT DISTINCT ON (update_id) * FROM record_updates
  WHERE record_id IN (SELECT record_id FROM film_credits)
    AND TRY_CAST(changes AS JSON) IS NOT NULL AND json_type(TRY_CAST(changes AS JSON)) = 'OBJECT'
),
kv AS (
  SELECT record_id, submitted_at, update_id, k, json_extract(CAST(changes AS JSON), '$."' || k || '"') AS val
  FROM m, unnest(json_keys(CAST(changes AS JSON))) AS u(k)
),
last AS (SELECT record_id, k, arg_max(val, (submitted_at, update_id)) AS val FROM kv GROUP BY ALL),
lastmsg AS (SELECT record_id, arg_max(update_id, (submitted_at, update_id)) AS last_update_id FROM m GROUP BY ALL),
lab AS (
  SELECT record_id, arg_max(new_label, (submitted_at, update_id)) AS nl FROM m WHERE new_label IS NOT NULL GROUP BY ALL
)
SELECT f.record_id, coalesce(lab.nl, f.security_label) AS security_label,
       CASE WHEN c4.k IS NOT NULL THEN TRY_CAST(json_extract_string(c4.val, '$') AS DOUBLE) ELSE CAST(f.votes AS DOUBLE) END AS votes,
       CASE WHEN c5.k IS NOT NULL THEN TRY_CAST(json_extract_string(c5.val, '$') AS DOUBLE) ELSE CAST(f.rating AS DOUBLE) END AS rating,
       CASE WHEN c7.k IS NOT NULL THEN TRY_CAST(json_extract_string(c7.val, '$') AS BOOLEAN) END AS updated,
       lm.last_update_id
FROM film_credits f JOIN lastmsg lm ON lm.record_id = f.record_id
LEFT JOIN lab ON lab.record_id = f.record_id
LEFT JOIN last c0 ON c0.record_id = f.record_id AND c0.k = 'actor'
LEFT JOIN last c1 ON c1.record_id = f.record_id AND c1.k = 'actor_code'
LEFT JOIN last c2 ON c2.record_id = f.record_id AND c2.k = 'film'
LEFT JOIN last c3 ON c3.record_id = f.record_id AND c3.k = 'year'
LEFT JOIN last c4 ON c4.record_id = f.record_id AND c4.k = 'votes'
LEFT JOIN last c5 ON c5.record_id = f.record_id AND c5.k = 'rating'
LEFT JOIN last c6 ON c6.record_id = f.record_id AND c6.k = 'film_code'
LEFT JOIN last c7 ON c7.record_id = f.record_id AND c7.k = 'updated'
LEFT JOIN last c8 ON c8.record_id = f.record_id AND c8.k = 'reviewed_by'
LEFT JOIN last c9 ON c9.record_id = f.record_id AND c9.k = 'note'
