WITH RECURSIVE requests AS (
    SELECT DISTINCT * FROM collection_change
    WHERE op = 'INSERT' AND weight > 0 AND collector_id IS NOT NULL AND date_collected IS NOT NULL
), loads AS (
    SELECT collector_id, date_collected, sum(weight) AS stored FROM waste_collection GROUP BY ALL
), queue AS MATERIALIZED (
    SELECT change_id, weight, vehicle_capacity, coalesce(stored, 0) AS opening,
           min(change_id) OVER same_shift AS shift, row_number() OVER same_shift AS place
    FROM requests
    LEFT JOIN collector USING (collector_id)
    LEFT JOIN loads USING (collector_id, date_collected)
    WINDOW same_shift AS (PARTITION BY collector_id, date_collected ORDER BY change_id)
), weighed AS (
    SELECT *, (opening + weight)::DECIMAL(20, 2) AS attempted FROM queue WHERE place = 1
    UNION ALL
    SELECT queue.*,
           attempted - if(attempted > queue.vehicle_capacity, weighed.weight, 0) + queue.weight
    FROM weighed JOIN queue ON queue.shift = weighed.shift AND queue.place = weighed.place + 1
)
SELECT change_id, attempted AS attempted_total, vehicle_capacity,
       (attempted > vehicle_capacity) IS NOT TRUE AS accepted
FROM weighed
