WITH deleted AS (
    SELECT collection_id FROM waste_collection
    WHERE collection_id IN (SELECT collection_id FROM collection_change WHERE op = 'DELETE')
)
SELECT 'waste_collection' AS table_name, collection_id AS row_id, collection_id FROM deleted
UNION ALL
SELECT 'disposal', disposal_id, collection_id FROM disposal JOIN deleted USING (collection_id)
