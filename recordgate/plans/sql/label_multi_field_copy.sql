-- Records of 'Film credits archive' labelled performer code AND year, missing parts replaced by RESTRICTED.
SELECT f.record_id,
       coalesce(nullif(trim(f.actor_code), ''), 'RESTRICTED') || '&' || coalesce(nullif(trim(CAST(f.year AS VARCHAR)), ''), 'RESTRICTED') AS label
FROM film_credits f JOIN datasets d ON d.dataset_id = f.dataset_id
WHERE d.dataset_name = 'Film credits archive'
