WITH collectors AS (
    SELECT min(collector_id) AS collector_id FROM collector GROUP BY vehicle_no
), types AS (
    SELECT type_id FROM waste_type
    QUALIFY type_id = min(type_id) OVER (PARTITION BY type_name) AND unit_cost >= 0
), plants AS (
    SELECT plant_id FROM processing_plant WHERE capacity > 0
), collections AS (
    SELECT collection_id
    FROM waste_collection
    JOIN collectors USING (collector_id) JOIN client USING (client_id) JOIN types USING (type_id)
    WHERE weight > 0
), disposals AS (
    SELECT disposal_id
    FROM disposal JOIN collections USING (collection_id) JOIN plants USING (plant_id)
    WHERE status IN ('Pending', 'Processing', 'Completed', 'Failed')
), counts (table_name, rows_read, rows_loaded) AS (
    SELECT 'collector', count(*), (SELECT count(*) FROM collectors) FROM collector
    UNION ALL
    SELECT 'client', count(*), count(*) FROM client
    UNION ALL
    SELECT 'waste_type', count(*), (SELECT count(*) FROM types) FROM waste_type
    UNION ALL
    SELECT 'processing_plant', count(*), (SELECT count(*) FROM plants) FROM processing_plant
    UNION ALL
    SELECT 'waste_collection', count(*), (SELECT count(*) FROM collections) FROM waste_collection
    UNION ALL
    SELECT 'disposal', count(*), (SELECT count(*) FROM disposals) FROM disposal
)
SELECT *, rows_read - rows_loaded AS rows_rejected FROM counts
