-- For each attribute of well-formed labels that no principal holds, the earliest record using it.
WITH parsed AS (
  SELECT record_id, written_at, security_label AS label,
         list_transform(string_split(trim(security_label), '|'),
                        lambda c: list_transform(string_split(c, '&'), lambda a: trim(a))) AS clauses
  FROM film_credits
),
used AS (
  SELECT DISTINCT record_id, written_at, attribute FROM parsed, unnest(flatten(parsed.clauses)) AS u(attribute)
  WHERE label IS NOT NULL AND trim(label) <> ''
    AND NOT list_bool_or(list_transform(clauses, lambda c: list_bool_or(list_transform(c, lambda a: a = '' OR regexp_matches(a, '[()]')))))
),
held AS (SELECT DISTINCT trim(a) AS attribute FROM principals, unnest(coalesce(attribute_names, [])) AS u(a))
SELECT attribute, arg_min(record_id, (written_at, record_id)) AS first_record_id, min(written_at) AS first_written_at
FROM used WHERE attribute NOT IN (SELECT attribute FROM held WHERE attribute IS NOT NULL)
GROUP BY attribute
