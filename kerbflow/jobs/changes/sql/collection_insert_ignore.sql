SELECT collection_id, collector_id, client_id, type_id, date_collected, weight, change_id
FROM collection_change ANTI JOIN waste_collection USING (collection_id)
WHERE op = 'INSERT' AND collection_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY collection_id ORDER BY change_id) = 1
