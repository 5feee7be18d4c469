-- Each record's label with attributes and clauses made distinct and sorted; malformed labels flagged.
WITH parsed AS (
  SELECT record_id, security_label AS label,
         list_transform(string_split(trim(security_label), '|'),
                        lambda c: list_transform(string_split(c, '&'), lambda a: trim(a))) AS clauses
  FROM film_credits
),
flagged AS (
  SELECT record_id, label, clauses,
         label IS NOT NULL AND trim(label) <> ''
           AND list_bool_or(list_transform(clauses, lambda c: list_bool_or(list_transform(c, lambda a: a = '' OR regexp_matches(a, '[()]'))))) AS bad
  FROM parsed
)
SELECT record_id,
       CASE WHEN label IS NULL OR bad THEN NULL
            WHEN trim(label) = '' THEN ''
            ELSE array_to_string(list_sort(list_distinct(list_transform(clauses, lambda c: array_to_string(list_sort(list_distinct(c)), '&')))), '|')
       END AS canonical_label,
       NOT bad AS is_valid
FROM flagged
