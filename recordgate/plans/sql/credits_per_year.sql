-- Credit records per dataset and release year.
SELECT dataset_id, year, count(*)::BIGINT AS credits FROM film_credits GROUP BY dataset_id, year
