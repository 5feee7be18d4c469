-- Per performer code as stored: credits, distinct films, mean rating, total votes.
SELECT actor_code, count(*)::BIGINT AS credits, count(DISTINCT film_code)::BIGINT AS films,
       avg(rating) AS avg_rating, sum(votes)::BIGINT AS total_votes
FROM film_credits GROUP BY actor_code
