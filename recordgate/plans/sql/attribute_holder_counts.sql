-- Per attribute held by an active principal or used by a well-formed label: holders and records mentioning it.
WITH parsed AS (
  SELECT security_label AS label,
         list_transform(string_split(trim(security_label), '|'),
                        lambda c: list_transform(string_split(c, '&'), lambda a: trim(a))) AS clauses
  FROM film_credits
),
good AS (
  SELECT label, clauses FROM parsed
  WHERE label IS NOT NULL AND trim(label) <> ''
    AND NOT list_bool_or(list_transform(clauses, lambda c: list_bool_or(list_transform(c, lambda a: a = '' OR regexp_matches(a, '[()]')))))
),
used AS (
  SELECT attribute, count(*)::BIGINT AS records
  FROM (SELECT DISTINCT rowid_ AS r, attribute FROM (SELECT row_number() OVER () AS rowid_, clauses FROM good) g,
        unnest(flatten(g.clauses)) AS u(attribute))
  GROUP BY attribute
),
holders AS (
  SELECT attribute, count(DISTINCT principal_id)::BIGINT AS holders
  FROM (SELECT principal_id, trim(a) AS attribute FROM principals, unnest(coalesce(attribute_names, [])) AS u(a)
        WHERE revoked_at IS NULL)
  WHERE attribute IS NOT NULL AND attribute <> ''
  GROUP BY attribute
)
SELECT coalesce(h.attribute, u.attribute) AS attribute,
       coalesce(h.holders, 0)::BIGINT AS holders, coalesce(u.records, 0)::BIGINT AS records
FROM holders h FULL OUTER JOIN used u ON h.attribute = u.attribute
