SELECT a.collection_id AS local_id, b.collection_id AS remote_id, collector_id,
       a.waste_type AS local_waste, b.waste_type AS remote_waste,
       a.weight_kg AS local_weight, b.weight_kg AS remote_weight
FROM collection_fragment AS a JOIN collection_fragment AS b USING (collector_id)
WHERE a.node = 'A' AND b.node = 'B' AND (a.weight_kg > 15 OR b.weight_kg > 20)
