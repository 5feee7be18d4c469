-- Per active principal and dataset readable through a group grant, credit records its attributes satisfy.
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
active AS (
  SELECT principal_id, coalesce(list_transform(attribute_names, lambda a: trim(a)), []) AS attrs,
         coalesce(group_names, []) AS groups
  FROM principals WHERE revoked_at IS NULL
),
reach AS (
  SELECT DISTINCT a.principal_id, g.dataset_id
  FROM active a JOIN group_grants g ON list_contains(a.groups, g.group_name)
  WHERE lower(trim(g.permission)) IN ('read', 'write', 'admin')
    AND g.dataset_id IN (SELECT dataset_id FROM film_credits)
)
SELECT r.principal_id, r.dataset_id,
       (SELECT count(*) FROM labels l
         WHERE l.dataset_id = r.dataset_id AND NOT l.closed
           AND (trim(l.label) = '' OR list_bool_or(list_transform(l.clauses, lambda c: list_bool_and(list_transform(c, lambda x: list_contains(a.attrs, x)))))))::BIGINT AS visible_records
FROM reach r JOIN active a ON a.principal_id = r.principal_id
