-- (active principal, held attribute) pairs where no well-formed credit label uses the attribute.
WITH parsed AS (
  SELECT security_label AS label,
         list_transform(string_split(trim(security_label), '|'),
                        lambda c: list_transform(string_split(c, '&'), lambda a: trim(a))) AS clauses
  FROM film_credits
),
used AS (
  SELECT DISTINCT attribute FROM parsed, unnest(flatten(parsed.clauses)) AS u(attribute)
  WHERE label IS NOT NULL AND trim(label) <> ''
    AND NOT list_bool_or(list_transform(clauses, lambda c: list_bool_or(list_transform(c, lambda a: a = '' OR regexp_matches(a, '[()]')))))
)
SELECT DISTINCT principal_id, trim(a) AS attribute
FROM principals, unnest(coalesce(attribute_names, [])) AS u(a)
WHERE revoked_at IS NULL AND a IS NOT NULL AND trim(a) <> ''
  AND trim(a) NOT IN (SELECT attribute FROM used)
