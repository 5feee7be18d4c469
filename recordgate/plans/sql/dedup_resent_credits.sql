-- Earliest written record of each group of identical credits, with the group size.
SELECT arg_min(record_id, (written_at, record_id)) AS record_id, count(*)::BIGINT AS copies
FROM film_credits GROUP BY dataset_id, actor, actor_code, film, year, votes, rating, film_code
