-- Pets of the 'pets labelled' dataset whose trimmed label is one of the reader's attributes, per raw pet.
SELECT p.pet, count(*)::BIGINT AS "count"
FROM pet_records p JOIN datasets d ON p.dataset_id = d.dataset_id
WHERE d.dataset_name = 'pets labelled'
  AND trim(p.label) IN ('KA1', 'RR 2', 'GX:40')
GROUP BY p.pet
