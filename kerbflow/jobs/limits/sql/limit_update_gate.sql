WITH weighed AS (
    SELECT change_id, request.collection_id, vehicle_capacity,
           request.weight + coalesce(sum(stored.weight), 0) AS counting_old,
           request.weight + coalesce(
               sum(stored.weight) FILTER (stored.collection_id <> request.collection_id), 0)
               AS attempted_total
    FROM (SELECT DISTINCT * FROM collection_change WHERE op = 'UPDATE') AS request
    LEFT JOIN collector USING (collector_id)
    LEFT JOIN waste_collection AS stored USING (collector_id, date_collected)
    WHERE request.collection_id IN (SELECT collection_id FROM waste_collection)
    GROUP BY change_id, request.collection_id, vehicle_capacity, request.weight
)
SELECT change_id, collection_id, attempted_total,
       (attempted_total > vehicle_capacity) IS NOT TRUE AS within_vehicle,
       (counting_old > vehicle_capacity) IS NOT TRUE AS within_vehicle_counting_old,
       (attempted_total > 100) IS NOT TRUE AS within_daily_limit
FROM weighed
