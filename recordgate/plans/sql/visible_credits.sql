-- Credit records visible to a reader holding pa4242001, pa4242002 and RESTRICTED.
WITH parsed AS (
  SELECT record_id, dataset_id, security_label,
         list_transform(string_split(trim(security_label), '|'),
                        lambda c: list_transform(string_split(c, '&'), lambda a: trim(a))) AS clauses
  FROM film_credits
)
SELECT record_id, dataset_id, security_label
FROM parsed
WHERE security_label IS NOT NULL
  AND (trim(security_label) = ''
       OR (NOT list_bool_or(list_transform(clauses, lambda c: list_bool_or(list_transform(c, lambda a: a = '' OR regexp_matches(a, '[()]')))))
           AND list_bool_or(list_transform(clauses, lambda c: list_bool_and(list_transform(c, lambda a: list_contains(['pa4242001', 'pa4242002', 'RESTRICTED'], a)))))))
