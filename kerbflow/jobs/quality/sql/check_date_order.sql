SELECT disposal_id, collection_id, date_collected, date_processed,
       (date_collected - date_processed)::INTEGER AS days_early
FROM disposal JOIN waste_collection USING (collection_id)
WHERE date_processed < date_collected
