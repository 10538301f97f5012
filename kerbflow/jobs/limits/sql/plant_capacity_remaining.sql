SELECT plant_id, capacity AS opening_capacity, coalesce(sum(weight), 0) AS charged_weight,
       capacity - coalesce(sum(weight), 0) AS remaining_capacity
FROM processing_plant
LEFT JOIN disposal USING (plant_id)
LEFT JOIN waste_collection USING (collection_id)
GROUP BY plant_id, capacity
