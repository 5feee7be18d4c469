-- Records of the 'pet-count-records' dataset per raw pet value.
SELECT p.pet, count(*)::BIGINT AS "count"
FROM pet_records p JOIN datasets d ON d.dataset_id = p.dataset_id
WHERE d.dataset_name = 'pet-count-records'
GROUP BY p.pet
