-- Each logged SQL request of the form SELECT * from "<dataset>" where "actor_code"='<code>': its page of visible records.
WITH req AS (
  SELECT request_id, principal_id, dataset_id, page_limit, page_offset,
         regexp_extract(expression, '^SELECT \* from "([^"]+)" where "(actor_code)"=''([^'']*)''$', ['ds', 'col', 'val']) AS m
  FROM query_requests WHERE kind = 'sql'
),
rec AS (
  SELECT *, list_transform(string_split(trim(security_label), '|'), lambda c: list_transform(string_split(c, '&'), lambda a: trim(a))) AS clauses
  FROM film_credits
),
pa AS (SELECT principal_id, coalesce(list_transform(attribute_names, lambda a: trim(a)), []) AS attrs FROM principals),
hits AS (
  SELECT r.request_id, r.page_limit, r.page_offset, c.*, row_number() OVER (PARTITION BY r.request_id ORDER BY c.record_id) AS position
  FROM req r LEFT JOIN pa ON pa.principal_id = r.principal_id
  JOIN rec c ON c.dataset_id = r.dataset_id AND c.dataset_id = r.m.ds AND c.actor_code = r.m.val
    AND c.security_label IS NOT NULL
    AND (trim(c.security_label) = ''
         OR (NOT list_bool_or(list_transform(c.clauses, lambda x: list_bool_or(list_transform(x, lambda a: a = '' OR regexp_matches(a, '[()]')))))
             AND list_bool_or(list_transform(c.clauses, lambda x: list_bool_and(list_transform(x, lambda a: list_contains(coalesce(pa.attrs, []), a)))))))
)
SELECT request_id, position, record_id, security_label, actor, actor_code, film, year, votes, rating, film_code FROM hits
WHERE position > coalesce(page_offset, 0) AND position <= coalesce(page_offset, 0) + coalesce(page_limit, 1000)
