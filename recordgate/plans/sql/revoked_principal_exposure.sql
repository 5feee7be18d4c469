-- Revoked principals whose groups still reach known datasets or whose attributes satisfy credit labels.
WITH parsed AS (
  SELECT security_label AS label,
         list_transform(string_split(trim(security_label), '|'),
                        lambda c: list_transform(string_split(c, '&'), lambda a: trim(a))) AS clauses
  FROM film_credits
),
labels AS (
  SELECT label, clauses,
         label IS NULL OR (trim(label) <> '' AND list_bool_or(list_transform(clauses, lambda c: list_bool_or(list_transform(c, lambda a: a = '' OR regexp_matches(a, '[()]')))))) AS closed
  FROM parsed
),
revoked AS (
  SELECT principal_id, revoked_at, coalesce(list_transform(attribute_names, lambda a: trim(a)), []) AS attrs,
         coalesce(group_names, []) AS groups
  FROM principals WHERE revoked_at IS NOT NULL
),
scored AS (
  SELECT r.principal_id, r.revoked_at,
         (SELECT count(DISTINCT g.dataset_id) FROM group_grants g
           WHERE list_contains(r.groups, g.group_name) AND g.permission IS NOT NULL
             AND g.dataset_id IN (SELECT dataset_id FROM datasets))::BIGINT AS reachable_datasets,
         (SELECT count(*) FROM labels l WHERE NOT l.closed
             AND (trim(l.label) = '' OR list_bool_or(list_transform(l.clauses, lambda c: list_bool_and(list_transform(c, lambda x: list_contains(r.attrs, x)))))))::BIGINT AS visible_credits
  FROM revoked r
)
SELECT * FROM scored WHERE reachable_datasets > 0 OR visible_credits > 0
