WITH counts (table_name, row_count) AS (
    SELECT 'collector', count(*) FROM collector
    UNION ALL SELECT 'client', count(*) FROM client
    UNION ALL SELECT 'waste_type', count(*) FROM waste_type
    UNION ALL SELECT 'processing_plant', count(*) FROM processing_plant
    UNION ALL SELECT 'waste_collection', count(*) FROM waste_collection
    UNION ALL SELECT 'disposal', count(*) FROM disposal
    UNION ALL SELECT 'collection_change', count(*) FROM collection_change
    UNION ALL SELECT 'collection_fragment', count(*) FROM collection_fragment
    UNION ALL SELECT 'disposal_log', count(*) FROM disposal_log
    UNION ALL SELECT 'category_hier', count(*) FROM category_hier
    UNION ALL SELECT 'material_triple', count(*) FROM material_triple
)
SELECT * FROM counts
UNION ALL
SELECT 'TOTAL', sum(row_count)::BIGINT FROM counts
