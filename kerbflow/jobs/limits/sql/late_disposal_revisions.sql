WITH RECURSIVE cuts AS (
    SELECT batch, lowest + (highest - lowest + 1) * batch // 3 AS first_unseen
    FROM (SELECT min(disposal_id)::HUGEINT AS lowest, max(disposal_id) AS highest FROM disposal),
        range(1, 4) AS batches(batch)
), queue AS MATERIALIZED (
    SELECT batch, disposal_id, plant_id, weight, capacity,
        row_number() OVER (PARTITION BY batch, plant_id ORDER BY date_processed, disposal_id) AS place
    FROM disposal JOIN waste_collection USING (collection_id) JOIN processing_plant USING (plant_id)
        JOIN cuts ON disposal_id < first_unseen
    WHERE status IN ('Pending', 'Processing', 'Completed', 'Failed') AND weight > 0
), judged AS (
    SELECT batch, plant_id, 0::BIGINT AS place, NULL::BIGINT AS disposal_id, NULL::VARCHAR AS verdict,
        capacity AS room
    FROM queue WHERE place = 1
    UNION ALL
    SELECT q.batch, q.plant_id, q.place, q.disposal_id, if(weight < room, 'accepted', 'plant_full'),
        if(weight < room, room - weight, room)::DECIMAL(10, 2)
    FROM judged j JOIN queue q ON q.batch = j.batch AND q.plant_id = j.plant_id AND q.place = j.place + 1
)
SELECT disposal_id, plant_id, arg_min(verdict, batch) AS first_outcome, arg_min(room, batch) AS first_remaining,
    arg_max(verdict, batch) AS outcome, arg_max(room, batch) AS remaining
FROM judged WHERE place > 0 GROUP BY disposal_id, plant_id
HAVING min(verdict) <> max(verdict) OR min(room) <> max(room)
