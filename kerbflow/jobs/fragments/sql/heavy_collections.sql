SELECT arrival_no, collection_id, strftime(collection_date, '%Y-%m-%d') AS collection_date,
       weight_kg, waste_type, full_name AS collector_name, area_zone
FROM collection_fragment JOIN collector USING (collector_id)
WHERE node = 'A' AND weight_kg > 16
