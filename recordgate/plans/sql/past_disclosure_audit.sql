-- Records that a search showed its principal and that their last label hides from it.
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
m AS (
  SELECT DISTINCT ON (update_id) * FROM record_updates
  WHERE record_id IN (SELECT record_id FROM film_credits) AND new_label IS NOT NULL
    AND TRY_CAST(changes AS JSON) IS NOT NULL AND json_type(TRY_CAST(changes AS JSON)) = 'OBJECT'
),
last AS (SELECT record_id, arg_max(new_label, (submitted_at, update_id)) AS label FROM m GROUP BY 1),
dated AS (
  SELECT h.request_id, h.principal_id, h.requested_at, h.record_id, h.attrs, l.label AS last_label,
         coalesce((SELECT arg_max(m.new_label, (m.submitted_at, m.update_id)) FROM m WHERE m.record_id = h.record_id AND m.submitted_at <= h.requested_at),
                  h.security_label) AS then_label
  FROM hit h JOIN last l ON l.record_id = h.record_id WHERE h.written_at <= h.requested_at
)
SELECT principal_id, record_id, min(requested_at) AS first_seen_at, count(*) AS requests FROM dated
WHERE (then_label IS NOT NULL AND (trim(then_label) = '' OR (
      NOT list_bool_or(list_transform(string_split_regex(then_label, '[|&]'), lambda a: trim(a) = '' OR regexp_matches(a, '[()]')))
      AND list_bool_or(list_transform(string_split(then_label, '|'), lambda c: list_bool_and(list_transform(string_split(c, '&'), lambda a: list_contains(attrs, trim(a)))))))))
  AND NOT (last_label IS NOT NULL AND (trim(last_label) = '' OR (
      NOT list_bool_or(list_transform(string_split_regex(last_label, '[|&]'), lambda a: trim(a) = '' OR regexp_matches(a, '[()]')))
      AND list_bool_or(list_transform(string_split(last_label, '|'), lambda c: list_bool_and(list_transform(string_split(c, '&'), lambda a: list_contains(attrs, trim(a)))))))))
GROUP BY 1, 2
