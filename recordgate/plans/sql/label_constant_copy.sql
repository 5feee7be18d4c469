-- Records of the 'pets constant' dataset, each labelled with the dataset's constant label.
SELECT p.record_id, d.constant_label AS label, p.pet, p.label AS label_field
FROM pet_records p JOIN datasets d ON d.dataset_id = p.dataset_id
WHERE d.dataset_name = 'pets constant'
