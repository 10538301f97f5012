WITH offences (column_name, bad_value) AS (
    SELECT 'disposal.status', status FROM disposal
    WHERE status NOT IN ('Pending', 'Processing', 'Completed', 'Failed')
    UNION ALL
    SELECT 'collection_fragment.status', status FROM collection_fragment
    WHERE status NOT IN ('SCHEDULED', 'PENDING', 'COMPLETED', 'CANCELLED')
    UNION ALL
    SELECT 'collection_fragment.waste_type', waste_type FROM collection_fragment
    WHERE waste_type NOT IN ('PLASTIC', 'PAPER', 'GLASS', 'METAL', 'ORGANIC', 'ELECTRONIC')
    UNION ALL
    SELECT 'disposal_log.disposal_method', disposal_method
    FROM (SELECT DISTINCT * FROM disposal_log)
    WHERE disposal_method NOT IN ('LANDFILL', 'RECYCLING', 'COMPOST', 'INCINERATION')
)
SELECT column_name, bad_value, count(*) AS row_count FROM offences GROUP BY ALL
