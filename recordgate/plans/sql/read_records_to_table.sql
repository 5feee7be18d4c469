-- Records of the 'pet-count-records' dataset over record_id and the four user fields.
SELECT p.record_id, p.event_date, p.pet, p.long_value, p.label
FROM pet_records p JOIN datasets d ON d.dataset_id = p.dataset_id
WHERE d.dataset_name = 'pet-count-records'
