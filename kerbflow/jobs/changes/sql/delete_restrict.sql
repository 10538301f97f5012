WITH uses (parent_table, parent_key, child) AS (
    SELECT 'collector', collector_id, collection_id
    FROM collector LEFT JOIN waste_collection USING (collector_id)
    UNION ALL
    SELECT 'client', client_id, collection_id
    FROM client LEFT JOIN waste_collection USING (client_id)
    UNION ALL
    SELECT 'waste_type', type_id, collection_id
    FROM waste_type LEFT JOIN waste_collection USING (type_id)
    UNION ALL
    SELECT 'processing_plant', plant_id, disposal_id
    FROM processing_plant LEFT JOIN disposal USING (plant_id)
)
SELECT parent_table, parent_key, count(child) AS referencing_rows, count(child) > 0 AS blocked
FROM uses
GROUP BY ALL
