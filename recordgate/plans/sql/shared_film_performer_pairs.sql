-- Performer pairs credited together in at least two distinct films.
WITH e AS (SELECT DISTINCT actor_code, film_code FROM film_credits WHERE actor_code IS NOT NULL AND film_code IS NOT NULL)
SELECT a.actor_code AS actor_a, b.actor_code AS actor_b, count(*)::BIGINT AS shared_films
FROM e a JOIN e b ON a.film_code = b.film_code AND a.actor_code < b.actor_code
GROUP BY 1, 2 HAVING count(*) >= 2
