-- Attributes used by well-formed credit labels that no principal holds, with records mentioning each.
WITH parsed AS (
  SELECT security_label AS label,
         list_transform(string_split(trim(security_label), '|'),
                        lambda c: list_transform(string_split(c, '&'), lambda a: trim(a))) AS clauses
  FROM film_credits
),
good AS (
  SELECT row_number() OVER () AS r, clauses FROM parsed
  WHERE label IS NOT NULL AND trim(label) <> ''
    AND NOT list_bool_or(list_transform(clauses, lambda c: list_bool_or(list_transform(c, lambda a: a = '' OR regexp_matches(a, '[()]')))))
),
used AS (
  SELECT attribute, count(*)::BIGINT AS records
  FROM (SELECT DISTINCT r, attribute FROM good, unnest(flatten(good.clauses)) AS u(attribute))
  GROUP BY attribute
),
held AS (
  SELECT DISTINCT trim(a) AS attribute FROM principals, unnest(coalesce(attribute_names, [])) AS u(a)
)
SELECT attribute, records FROM used WHERE attribute NOT IN (SELECT attribute FROM held WHERE attribute IS NOT NULL)
