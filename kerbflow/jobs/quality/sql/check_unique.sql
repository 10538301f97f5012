WITH held (key_name, key_value) AS (
    SELECT 'collection_fragment.collection_id', collection_id::VARCHAR FROM collection_fragment
    UNION ALL SELECT 'collector.vehicle_no', vehicle_no FROM collector
    UNION ALL SELECT 'waste_type.type_name', type_name FROM waste_type
)
SELECT key_name, key_value, count(*) AS row_count
FROM held
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
