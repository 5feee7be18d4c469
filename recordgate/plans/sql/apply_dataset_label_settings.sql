-- Every credit and pet record labelled from its dataset's parser, fields, missing-value policy and replacement.
WITH rec AS (
  SELECT record_id, dataset_id,
         MAP(['actor', 'actor_code', 'film', 'year', 'votes', 'rating', 'film_code'],
             [actor, actor_code, film, CAST(year AS VARCHAR), CAST(votes AS VARCHAR), CAST(rating AS VARCHAR), film_code]) AS vals
  FROM film_credits
  UNION ALL
  SELECT record_id, dataset_id,
         MAP(['event_date', 'pet', 'long_value', 'label'], [event_date, pet, CAST(long_value AS VARCHAR), label])
  FROM pet_records
),
s AS (
  SELECT r.record_id, r.dataset_id, d.label_parser AS p, lower(trim(coalesce(d.handling_policy, 'ignore'))) AS pol,
         d.replacement_label AS rep, d.constant_label AS con,
         list_transform(coalesce(d.labelled_fields, []), lambda f: trim(r.vals[f])) AS parts
  FROM rec r LEFT JOIN datasets d ON d.dataset_id = r.dataset_id
),
f AS (
  SELECT *, list_filter(parts, lambda x: x IS NOT NULL AND x <> '') AS present,
         coalesce(list_bool_or(list_transform(parts, lambda x: x IS NULL OR x = '')), false) AS has_missing
  FROM s
),
g AS (
  SELECT *,
         p IS NOT NULL AND p <> 'apply-label-to-all-records-parser'
           AND ((pol = 'drop' AND has_missing)
                OR (p = 'simple-parser' AND coalesce(list_bool_or(list_transform(present, lambda x: regexp_matches(x, '[&|()]'))), false))) AS dropped
  FROM f
)
SELECT record_id, dataset_id, NOT dropped AS kept,
       CASE WHEN p IS NULL THEN ''
            WHEN p = 'apply-label-to-all-records-parser' THEN con
            WHEN dropped THEN NULL
            WHEN pol = 'replace' THEN array_to_string(list_transform(parts, lambda x: CASE WHEN x IS NULL OR x = '' THEN trim(rep) ELSE x END), '&')
            ELSE array_to_string(present, '&') END AS label
FROM g
