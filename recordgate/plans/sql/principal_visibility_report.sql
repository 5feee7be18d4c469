-- Per active principal and credit dataset, records whose label the principal's attributes satisfy.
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
  SELECT principal_id,
         coalesce(list_transform(attribute_names, lambda a: trim(a)), []) AS attrs
  FROM principals WHERE revoked_at IS NULL
),
ds AS (SELECT DISTINCT dataset_id FROM film_credits)
SELECT h.principal_id, ds.dataset_id,
       (SELECT count(*) FROM labels l
         WHERE l.dataset_id = ds.dataset_id AND NOT l.closed
           AND (trim(l.label) = '' OR list_bool_or(list_transform(l.clauses, lambda c: list_bool_and(list_transform(c, lambda a: list_contains(h.attrs, a)))))))::BIGINT AS visible_records
FROM held h CROSS JOIN ds
