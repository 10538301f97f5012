SELECT arrival_no, collection_id, collection_date, weight_kg, waste_type,
       full_name AS collector_name, vehicle_type
FROM collection_fragment JOIN collector USING (collector_id)
WHERE node = 'A' AND weight_kg BETWEEN 15 AND 35
