WITH RECURSIVE queue AS (
    SELECT arrival_no, weight_kg, min(arrival_no) OVER same_day AS day,
           row_number() OVER same_day AS place
    FROM collection_fragment
    WHERE weight_kg > 0 AND collector_id IS NOT NULL AND collection_date IS NOT NULL
    WINDOW same_day AS (PARTITION BY collector_id, collection_date ORDER BY arrival_no)
), weighed AS (
    SELECT *, weight_kg::DECIMAL(20, 2) AS attempted FROM queue WHERE place = 1
    UNION ALL
    SELECT queue.*, attempted - if(attempted > 100, weighed.weight_kg, 0) + queue.weight_kg
    FROM weighed JOIN queue ON queue.day = weighed.day AND queue.place = weighed.place + 1
)
SELECT arrival_no, collector_id, collection_date, coalesce(attempted, weight_kg) AS attempted_total,
       (attempted_total > 100) IS NOT TRUE AS accepted
FROM collection_fragment LEFT JOIN (SELECT arrival_no, attempted FROM weighed) USING (arrival_no)
WHERE (weight_kg <= 0) IS NOT TRUE
