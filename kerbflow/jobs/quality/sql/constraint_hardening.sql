WITH current_disposal AS (
    SELECT * FROM disposal_log
    WHERE disposal_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY disposal_id ORDER BY log_id DESC) = 1 AND op <> 'DELETE'
)
SELECT 'chk_weight_positive' AS constraint_name, 'collection' AS table_name,
       'weight_kg > 0' AS check_condition,
       count(*) AS rows_checked, count(*) FILTER (weight_kg <= 0) AS violations
FROM collection_fragment
UNION ALL
SELECT 'chk_valid_status', 'collection',
       $$status IN ('SCHEDULED', 'PENDING', 'COMPLETED', 'CANCELLED')$$,
       count(*), count(*) FILTER (status NOT IN ('SCHEDULED', 'PENDING', 'COMPLETED', 'CANCELLED'))
FROM collection_fragment
UNION ALL
SELECT 'chk_valid_waste_type', 'collection',
       $$waste_type IN ('PLASTIC', 'PAPER', 'GLASS', 'METAL', 'ORGANIC', 'ELECTRONIC')$$,
       count(*), count(*) FILTER (
           waste_type NOT IN ('PLASTIC', 'PAPER', 'GLASS', 'METAL', 'ORGANIC', 'ELECTRONIC'))
FROM collection_fragment
UNION ALL
SELECT 'chk_disposal_method', 'disposal',
       $$disposal_method IN ('LANDFILL', 'RECYCLING', 'COMPOST', 'INCINERATION')$$,
       count(*), count(*) FILTER (
           disposal_method NOT IN ('LANDFILL', 'RECYCLING', 'COMPOST', 'INCINERATION'))
FROM current_disposal
UNION ALL
SELECT 'chk_positive_cost', 'disposal', 'facility IS NOT NULL',
       count(*), count(*) FILTER (facility IS NULL)
FROM current_disposal
