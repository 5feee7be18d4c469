-- Change messages whose sender may not see the record or may not write to its dataset.
WITH sent AS (
  SELECT DISTINCT u.update_id, u.record_id, u.principal_id, c.dataset_id, c.security_label AS label,
         list_transform(string_split(trim(c.security_label), '|'),
                        lambda c: list_transform(string_split(c, '&'), lambda a: trim(a))) AS clauses
  FROM record_updates u JOIN film_credits c ON c.record_id = u.record_id
),
rights AS (
  SELECT s.update_id, s.record_id, s.principal_id,
         p.principal_id IS NOT NULL AND s.label IS NOT NULL AND (trim(s.label) = ''
           OR (NOT list_bool_or(list_transform(s.clauses, lambda x: list_bool_or(list_transform(x, lambda a: a = '' OR regexp_matches(a, '[()]')))))
               AND list_bool_or(list_transform(s.clauses, lambda x: list_bool_and(list_transform(x,
                     lambda a: list_contains(coalesce(list_transform(p.attribute_names, lambda b: trim(b)), []), a))))))) AS can_see,
         EXISTS (SELECT 1 FROM group_grants g
                 WHERE g.dataset_id = s.dataset_id AND lower(trim(g.permission)) IN ('write', 'admin')
                   AND list_contains(p.group_names, g.group_name)) AS can_write
  FROM sent s LEFT JOIN principals p ON p.principal_id = s.principal_id
)
SELECT update_id, record_id, principal_id, can_see, can_write FROM rights WHERE NOT (can_see AND can_write)
