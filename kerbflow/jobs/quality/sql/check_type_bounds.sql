WITH sizes (table_name, row_id, column_name, actual_size, bound) AS (
    SELECT 'collection_fragment', arrival_no, 'waste_type', length(rtrim(waste_type, ' ')), 20
    FROM collection_fragment
    UNION
    SELECT 'collection_fragment', arrival_no, 'status', length(rtrim(status, ' ')), 15
    FROM collection_fragment
    UNION
    SELECT 'collection_fragment', arrival_no, 'weight_kg', length(abs(weight_kg)::VARCHAR) - 3, 6
    FROM collection_fragment
    UNION
    SELECT 'disposal_log', log_id, 'disposal_method', length(rtrim(disposal_method, ' ')), 20
    FROM disposal_log
    UNION
    SELECT 'disposal_log', log_id, 'facility', length(rtrim(facility, ' ')), 50
    FROM disposal_log
)
SELECT table_name, row_id, column_name, actual_size::INTEGER AS actual_size
FROM sizes
WHERE actual_size > bound
