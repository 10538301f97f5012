SELECT plant_id, date_processed, count(*) AS disposals, sum(weight) AS daily_weight,
       capacity - sum(sum(weight)) OVER (PARTITION BY plant_id ORDER BY date_processed)
           AS remaining_capacity,
       remaining_capacity <= 0 AS exhausted
FROM disposal JOIN processing_plant USING (plant_id) JOIN waste_collection USING (collection_id)
GROUP BY plant_id, date_processed, capacity
