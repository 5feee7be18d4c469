-- Distinct (term, record) pairs: lower-cased letter-digit runs of the indexed credit fields.
SELECT DISTINCT term, record_id FROM (
  SELECT record_id, unnest(list_distinct(list_concat(coalesce(list_transform(regexp_extract_all(actor, '[\p{L}\p{N}]+'), lambda t: lower(t)), []), coalesce(list_transform(regexp_extract_all(actor_code, '[\p{L}\p{N}]+'), lambda t: lower(t)), []), coalesce(list_transform(regexp_extract_all(film, '[\p{L}\p{N}]+'), lambda t: lower(t)), []), coalesce(list_transform(regexp_extract_all(film_code, '[\p{L}\p{N}]+'), lambda t: lower(t)), []), coalesce(list_transform(regexp_extract_all(CAST(year AS VARCHAR), '[\p{L}\p{N}]+'), lambda t: lower(t)), []), coalesce(list_transform(regexp_extract_all(CAST(votes AS VARCHAR), '[\p{L}\p{N}]+'), lambda t: lower(t)), [])))) AS term FROM film_credits
)
