-- Per credit dataset, records that no active principal's attributes satisfy.
WITH parsed AS (
  SELECT dataset_id, security_label AS label,
         list_transform(string_split(trim(security_label), '|'),
                        lambda c: list_transform(string_split(c, '&'), lambda a: trim(a))) AS clauses
  FROM film_credits
),
labels AS (
  SELECT dataset_id, label, clauses,
         label IS NULL OR (trim(label) <> '' AND list_bool_or(list_transform(clauses, lambda c: list_bool_or(list_transform(c, lambda a: a = '' OR regexp_matches(a, '[()]')))))) AS closed
  FROM parsed
),
held AS (
  SELECT principal_id, coalesce(list_transform(attribute_names, lambda a: trim(a)), []) AS attrs
  FROM principals WHERE revoked_at IS NULL
)
SELECT dataset_id, count(*)::BIGINT AS records,
       sum(CASE WHEN closed THEN 1
                WHEN trim(label) = '' THEN 0
                WHEN EXISTS (SELECT 1 FROM held h WHERE list_bool_or(list_transform(clauses, lambda c: list_bool_and(list_transform(c, lambda a: list_contains(h.attrs, a)))))) THEN 0
                ELSE 1 END)::BIGINT AS hidden_records
FROM labels GROUP BY dataset_id
