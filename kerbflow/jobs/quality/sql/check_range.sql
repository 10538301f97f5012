SELECT 'waste_type' AS table_name, type_id AS row_id, 'unit_cost >= 0' AS check_condition,
       unit_cost AS bad_value
FROM waste_type WHERE unit_cost < 0
UNION ALL
SELECT 'processing_plant', plant_id, 'capacity > 0', capacity
FROM processing_plant WHERE capacity <= 0
UNION ALL
SELECT 'waste_collection', collection_id, 'weight > 0', weight
FROM waste_collection WHERE weight <= 0
