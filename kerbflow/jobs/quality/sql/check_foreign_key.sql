SELECT 'waste_collection' AS child_table, collection_id AS row_id,
       'collector_id' AS column_name, collector_id AS missing_key
FROM waste_collection ANTI JOIN collector USING (collector_id)
UNION ALL
SELECT 'waste_collection', collection_id, 'client_id', client_id
FROM waste_collection ANTI JOIN client USING (client_id)
UNION ALL
SELECT 'waste_collection', collection_id, 'type_id', type_id
FROM waste_collection ANTI JOIN waste_type USING (type_id)
UNION ALL
SELECT 'disposal', disposal_id, 'collection_id', collection_id
FROM disposal ANTI JOIN waste_collection USING (collection_id)
UNION ALL
SELECT 'disposal', disposal_id, 'plant_id', plant_id
FROM disposal ANTI JOIN processing_plant USING (plant_id)
