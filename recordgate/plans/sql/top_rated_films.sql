-- Ten films with the highest mean rating among films with at least 10,000 votes.
WITH f AS (
  SELECT film_code, avg(rating) AS mean_rating, coalesce(sum(votes), 0)::BIGINT AS total_votes
  FROM film_credits GROUP BY film_code
  HAVING avg(rating) IS NOT NULL AND coalesce(sum(votes), 0) >= 10000
)
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY round(mean_rating, 9) DESC, film_code ASC NULLS LAST))::INT AS rank,
         film_code, mean_rating, total_votes FROM f
) WHERE rank <= 10
