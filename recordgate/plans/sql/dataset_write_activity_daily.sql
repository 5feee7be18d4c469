-- Records written per dataset per calendar day of written_at.
SELECT dataset_id, CAST(written_at AS DATE) AS day, count(*)::BIGINT AS records
FROM (SELECT dataset_id, written_at FROM film_credits UNION ALL SELECT dataset_id, written_at FROM pet_records)
GROUP BY ALL
