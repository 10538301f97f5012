SELECT disposal_id, collection_id, if(collection_id % 2 = 0, 'A', 'B') AS node, collector_id,
       plant_id, status, weight, (date_processed - date_collected)::INTEGER AS lag_days
FROM disposal JOIN waste_collection USING (collection_id)
