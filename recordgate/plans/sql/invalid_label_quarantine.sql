-- Records whose non-blank label has an empty operand or a parenthesis.
WITH parsed AS (
  SELECT record_id, dataset_id, security_label,
         list_transform(string_split(trim(security_label), '|'),
                        lambda c: list_transform(string_split(c, '&'), lambda a: trim(a))) AS clauses
  FROM film_credits
)
SELECT record_id, dataset_id, security_label FROM parsed
WHERE security_label IS NOT NULL AND trim(security_label) <> ''
  AND list_bool_or(list_transform(clauses, lambda c: list_bool_or(list_transform(c, lambda a: a = '' OR regexp_matches(a, '[()]')))))
