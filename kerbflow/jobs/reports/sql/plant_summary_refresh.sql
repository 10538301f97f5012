-- Every state is computed afresh. The mean is rounded in whole hundredths.
WITH states AS (
    SELECT range::INTEGER AS state_no FROM range(5)
), new_weights AS (
    SELECT collection_id, arg_max(weight, change_id) AS new_weight
    FROM collection_change SEMI JOIN waste_collection USING (collection_id)
    WHERE op = 'UPDATE' AND weight > 0 GROUP BY ALL
), gone AS (
    SELECT collection_id FROM waste_collection
    SEMI JOIN (FROM collection_change WHERE op = 'DELETE') USING (collection_id)
), loads AS (
    SELECT state_no, plant_id,
           if(state_no >= 2, coalesce(new_weight, weight), weight) AS weight,
           if(state_no >= 3 AND status = 'Processing', 'Completed', status) AS status
    FROM states, (disposal LEFT JOIN waste_collection USING (collection_id)
                           LEFT JOIN new_weights USING (collection_id))
    WHERE (state_no > 0 OR date_processed < DATE '2024-07-01')
      AND (state_no < 4 OR collection_id NOT IN (FROM gone))
)
SELECT state_no, plant_id, count(status) AS total_processed_records,
       sum(weight)::DECIMAL(20, 2) AS total_waste_processed,
       (sign(sum(weight)) * ((2 * (abs(sum(weight)) * 100)::BIGINT + count(weight))
                             // nullif(2 * count(weight), 0)) * 0.01
       )::DECIMAL(10, 2) AS average_waste_per_process,
       count(*) FILTER (status = 'Completed') AS completed_processes,
       count(*) FILTER (status = 'Processing') AS ongoing_processes,
       count(*) FILTER (status = 'Pending') AS pending_processes
FROM (FROM states, processing_plant) LEFT JOIN loads USING (state_no, plant_id)
GROUP BY ALL
