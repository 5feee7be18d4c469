-- Credit records per dataset in hourly windows of written_at.
SELECT dataset_id, date_trunc('hour', written_at) AS window_start,
       date_trunc('hour', written_at) + INTERVAL 1 HOUR AS window_end, count(*)::BIGINT AS records
FROM film_credits GROUP BY ALL
