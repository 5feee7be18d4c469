-- Each logged SQL request of the form SELECT * from "<dataset>" where "actor_code"='<code>': rows its principal sees.
WITH req AS (
  SELECT request_id, principal_id, page_limit, page_offset,
         regexp_extract(expression, '^SELECT \* from "([^"]+)" where "(actor_code)"=''([^'']*)''$', ['ds', 'col', 'val']) AS m
  FROM query_requests WHERE kind = 'sql'
),
rec AS (
  SELECT record_id, dataset_id, actor_code, security_label,
         list_transform(string_split(trim(security_label), '|'),
                        lambda c: list_transform(string_split(c, '&'), lambda a: trim(a))) AS clauses
  FROM film_credits
),
pa AS (SELECT principal_id, coalesce(list_transform(attribute_names, lambda a: trim(a)), []) AS attrs FROM principals),
counted AS (
  SELECT r.request_id, r.page_limit, r.page_offset,
         (r.m.ds <> '' AND r.m.ds IN (SELECT dataset_id FROM datasets)) AS valid,
         count(c.record_id) AS n
  FROM req r LEFT JOIN pa ON pa.principal_id = r.principal_id
  LEFT JOIN rec c ON c.dataset_id = r.m.ds AND c.actor_code = r.m.val
    AND c.security_label IS NOT NULL
    AND (trim(c.security_label) = ''
         OR (NOT list_bool_or(list_transform(c.clauses, lambda x: list_bool_or(list_transform(x, lambda a: a = '' OR regexp_matches(a, '[()]')))))
             AND list_bool_or(list_transform(c.clauses, lambda x: list_bool_and(list_transform(x, lambda a: list_contains(coalesce(pa.attrs, []), a)))))))
  GROUP BY ALL
)
SELECT request_id,
       CASE WHEN valid THEN 'ok' ELSE 'error' END AS status,
       CASE WHEN valid THEN n END::BIGINT AS total_rows,
       CASE WHEN valid THEN greatest(0, least(coalesce(page_limit, 1000), n - coalesce(page_offset, 0))) END::BIGINT AS returned
FROM counted
