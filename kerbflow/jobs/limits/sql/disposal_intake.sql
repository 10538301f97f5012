WITH RECURSIVE screened AS (
    SELECT disposal_id, plant_id, date_processed, weight, capacity,
           CASE WHEN weight IS NULL OR capacity IS NULL THEN 'unknown_reference'
                WHEN weight <= 0 OR status NOT IN ('Pending', 'Processing', 'Completed', 'Failed')
                THEN 'invalid' END AS refusal
    FROM disposal
    LEFT JOIN processing_plant USING (plant_id)
    LEFT JOIN waste_collection USING (collection_id)
), queue AS MATERIALIZED (
    SELECT *,
           row_number() OVER (PARTITION BY plant_id ORDER BY date_processed, disposal_id) AS place
    FROM screened
    WHERE refusal IS NULL
), drawn (disposal_id, plant, place, fits, remaining) AS (
    SELECT NULL::BIGINT, plant_id, 0::BIGINT, false, capacity FROM processing_plant
    UNION ALL
    SELECT queue.disposal_id, plant, queue.place, weight < remaining,
           if(weight < remaining, remaining - weight, remaining)
    FROM drawn JOIN queue ON queue.plant_id = plant AND queue.place = drawn.place + 1
)
SELECT disposal_id, plant_id, coalesce(refusal, if(fits, 'accepted', 'plant_full')) AS outcome,
       remaining
FROM screened LEFT JOIN drawn USING (disposal_id)
