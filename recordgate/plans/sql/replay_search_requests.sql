-- Each logged search: visible records of its dataset holding every query term, before and after paging.
WITH req AS (
  SELECT request_id, principal_id, dataset_id, page_limit, page_offset,
         list_distinct(coalesce(list_transform(regexp_extract_all(lower(trim(expression)), '[\p{L}\p{N}]+'), lambda t: lower(t)), [])) AS terms
  FROM query_requests WHERE kind = 'search'
),
rec AS (
  SELECT record_id, dataset_id, security_label, list_distinct(list_concat(coalesce(list_transform(regexp_extract_all(actor, '[\p{L}\p{N}]+'), lambda t: lower(t)), []), coalesce(list_transform(regexp_extract_all(actor_code, '[\p{L}\p{N}]+'), lambda t: lower(t)), []), coalesce(list_transform(regexp_extract_all(film, '[\p{L}\p{N}]+'), lambda t: lower(t)), []), coalesce(list_transform(regexp_extract_all(film_code, '[\p{L}\p{N}]+'), lambda t: lower(t)), []), coalesce(list_transform(regexp_extract_all(CAST(year AS VARCHAR), '[\p{L}\p{N}]+'), lambda t: lower(t)), []), coalesce(list_transform(regexp_extract_all(CAST(votes AS VARCHAR), '[\p{L}\p{N}]+'), lambda t: lower(t)), []))) AS terms,
         list_transform(string_split(trim(security_label), '|'),
                        lambda c: list_transform(string_split(c, '&'), lambda a: trim(a))) AS clauses
  FROM film_credits
),
pa AS (SELECT principal_id, coalesce(list_transform(attribute_names, lambda a: trim(a)), []) AS attrs FROM principals),
hits AS (
  SELECT r.request_id, count(c.record_id) AS total_hits
  FROM req r LEFT JOIN pa ON pa.principal_id = r.principal_id
  LEFT JOIN rec c ON c.dataset_id = r.dataset_id AND len(r.terms) > 0 AND list_has_all(c.terms, r.terms)
    AND c.security_label IS NOT NULL
    AND (trim(c.security_label) = ''
         OR (NOT list_bool_or(list_transform(c.clauses, lambda x: list_bool_or(list_transform(x, lambda a: a = '' OR regexp_matches(a, '[()]')))))
             AND list_bool_or(list_transform(c.clauses, lambda x: list_bool_and(list_transform(x, lambda a: list_contains(coalesce(pa.attrs, []), a)))))))
  GROUP BY r.request_id
)
SELECT r.request_id, h.total_hits::BIGINT AS total_hits,
       greatest(0, least(coalesce(r.page_limit, 100), h.total_hits - coalesce(r.page_offset, 0)))::BIGINT AS returned
FROM req r JOIN hits h ON h.request_id = r.request_id
