SELECT collector_id, full_name, area_zone, vehicle_capacity, sum(weight) AS total_collected
FROM collector LEFT JOIN waste_collection USING (collector_id)
GROUP BY ALL
