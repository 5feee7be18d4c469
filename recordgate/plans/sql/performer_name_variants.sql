-- Performer codes with more than one distinct stored name.
SELECT actor_code, count(DISTINCT actor)::BIGINT AS raw_names, count(DISTINCT lower(trim(actor)))::BIGINT AS normal_names,
       count(*)::BIGINT AS credits
FROM film_credits WHERE actor_code IS NOT NULL AND actor IS NOT NULL
GROUP BY actor_code HAVING count(DISTINCT actor) > 1
