SELECT collection_id, full_name AS collector, client_name AS client, type_name AS waste_type,
       weight, date_collected
FROM waste_collection
JOIN collector USING (collector_id)
JOIN client USING (client_id)
JOIN waste_type USING (type_id)
