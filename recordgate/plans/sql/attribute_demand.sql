-- Attributes whose absence alone hid a matching record from a logged search.
WITH req AS (
  SELECT request_id, principal_id, dataset_id, requested_at, list_distinct(list_transform(regexp_extract_all(expression, '[\p{L}\p{N}]+'), lambda t: lower(t))) AS terms
  FROM query_requests WHERE kind = 'search'
),
rec AS (SELECT record_id, dataset_id, security_label, written_at, list_distinct(flatten([coalesce(list_transform(regexp_extract_all(CAST(actor AS VARCHAR), '[\p{L}\p{N}]+'), lambda t: lower(t)), []), coalesce(list_transform(regexp_extract_all(CAST(actor_code AS VARCHAR), '[\p{L}\p{N}]+'), lambda t: lower(t)), []), coalesce(list_transform(regexp_extract_all(CAST(film AS VARCHAR), '[\p{L}\p{N}]+'), lambda t: lower(t)), []), coalesce(list_transform(regexp_extract_all(CAST(film_code AS VARCHAR), '[\p{L}\p{N}]+'), lambda t: lower(t)), []), coalesce(list_transform(regexp_extract_all(CAST(year AS VARCHAR), '[\p{L}\p{N}]+'), lambda t: lower(t)), []), coalesce(list_transform(regexp_extract_all(CAST(votes AS VARCHAR), '[\p{L}\p{N}]+'), lambda t: lower(t)), [])])) AS terms FROM film_credits),
pa AS (SELECT principal_id, coalesce(list_transform(attribute_names, lambda a: trim(a)), []) AS attrs FROM principals),
hit AS (
  SELECT r.request_id, r.principal_id, r.requested_at, c.record_id, c.written_at, c.security_label, coalesce(pa.attrs, []) AS attrs
  FROM req r JOIN rec c ON c.dataset_id = r.dataset_id AND len(r.terms) > 0 AND list_has_all(c.terms, r.terms)
  LEFT JOIN pa ON pa.principal_id = r.principal_id
),
hidden AS (
  SELECT DISTINCT request_id, principal_id, security_label, attrs FROM hit
  WHERE security_label IS NOT NULL AND trim(security_label) <> ''
    AND NOT list_bool_or(list_transform(string_split_regex(security_label, '[|&]'), lambda a: trim(a) = '' OR regexp_matches(a, '[()]')))
    AND NOT (security_label IS NOT NULL AND (trim(security_label) = '' OR (
      NOT list_bool_or(list_transform(string_split_regex(security_label, '[|&]'), lambda a: trim(a) = '' OR regexp_matches(a, '[()]')))
      AND list_bool_or(list_transform(string_split(security_label, '|'), lambda c: list_bool_and(list_transform(string_split(c, '&'), lambda a: list_contains(attrs, trim(a)))))))))
),
lacked AS (
  SELECT request_id, principal_id, list_distinct(list_filter(list_transform(string_split(c, '&'), lambda a: trim(a)), lambda a: NOT list_contains(attrs, a))) AS missing
  FROM hidden, unnest(string_split(security_label, '|')) AS u(c)
)
SELECT missing[1] AS attribute, count(DISTINCT request_id) AS requests, count(DISTINCT principal_id) AS principals
FROM lacked WHERE len(missing) = 1 GROUP BY 1
