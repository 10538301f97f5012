SELECT collector_id, date_collected, count(*) AS collection_count, sum(weight) AS daily_total,
       vehicle_capacity, sum(weight) - vehicle_capacity AS excess
FROM waste_collection JOIN collector USING (collector_id)
GROUP BY collector_id, date_collected, vehicle_capacity
HAVING sum(weight) > vehicle_capacity
