-- The mean is rounded in whole hundredths, since a decimal division would go through a double.
SELECT plant_id, plant_location, supervisor, capacity AS remaining_capacity,
       count(disposal_id) AS total_processed_records,
       sum(weight) AS total_waste_processed,
       (sign(sum(weight))
           * (((abs(sum(weight)) * 200)::HUGEINT + count(weight)) // nullif(2 * count(weight), 0)))
           ::DECIMAL(18, 0) * 0.01 AS average_waste_per_process,
       count(*) FILTER (status = 'Completed') AS completed_processes,
       count(*) FILTER (status = 'Processing') AS ongoing_processes,
       count(*) FILTER (status = 'Pending') AS pending_processes
FROM processing_plant
LEFT JOIN disposal USING (plant_id)
LEFT JOIN waste_collection USING (collection_id)
GROUP BY ALL
