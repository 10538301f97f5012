SELECT collection_id, change_id, stored.weight AS old_weight, request.weight AS new_weight,
       request.weight - stored.weight AS weight_delta
FROM collection_change AS request JOIN waste_collection AS stored USING (collection_id)
WHERE op = 'UPDATE' AND request.weight > 0
QUALIFY row_number() OVER (PARTITION BY collection_id ORDER BY change_id DESC) = 1
