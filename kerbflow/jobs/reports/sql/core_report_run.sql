SELECT 'waste_by_city' AS report, count(DISTINCT city) AS report_rows,
       coalesce(sum(weight), 0) AS total_weight
FROM waste_collection JOIN client USING (client_id)
UNION ALL
SELECT 'top_recycling_collectors', count(DISTINCT collector_id), coalesce(sum(weight), 0)
FROM waste_collection JOIN collector USING (collector_id) JOIN waste_type USING (type_id)
WHERE recyclable
UNION ALL
SELECT 'plant_processing_summary', count(DISTINCT plant_id), coalesce(sum(weight), 0)
FROM processing_plant
LEFT JOIN disposal USING (plant_id)
LEFT JOIN waste_collection USING (collection_id)
UNION ALL
SELECT 'collection_details', count(*), coalesce(sum(weight), 0)
FROM waste_collection
JOIN collector USING (collector_id)
JOIN client USING (client_id)
JOIN waste_type USING (type_id)
UNION ALL
SELECT 'collector_totals', count(DISTINCT collector_id), coalesce(sum(weight), 0)
FROM collector LEFT JOIN waste_collection USING (collector_id)
