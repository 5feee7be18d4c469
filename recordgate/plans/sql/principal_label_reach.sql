-- Per active principal and workspace, the distinct labels it can read and the records behind them.
WITH labels AS (
  SELECT d.workspace_id, trim(c.security_label) AS label, count(*) AS n,
         list_transform(string_split(trim(c.security_label), '|'),
                        lambda c: list_transform(string_split(c, '&'), lambda a: trim(a))) AS clauses
  FROM film_credits c JOIN datasets d ON d.dataset_id = c.dataset_id
  WHERE c.security_label IS NOT NULL
  GROUP BY ALL
),
held AS (
  SELECT principal_id, coalesce(list_transform(attribute_names, lambda a: trim(a)), []) AS attrs
  FROM principals WHERE revoked_at IS NULL
)
SELECT h.principal_id, l.workspace_id, count(*)::BIGINT AS labels, sum(l.n)::BIGINT AS records
FROM held h JOIN labels l ON l.label = ''
  OR (NOT list_bool_or(list_transform(l.clauses, lambda x: list_bool_or(list_transform(x, lambda a: a = '' OR regexp_matches(a, '[()]')))))
      AND list_bool_or(list_transform(l.clauses, lambda x: list_bool_and(list_transform(x, lambda a: list_contains(h.attrs, a))))))
GROUP BY ALL
