WITH current_disposal AS (
    SELECT * FROM disposal_log
    WHERE disposal_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY disposal_id ORDER BY log_id DESC) = 1 AND op <> 'DELETE'
), sides (side, rows_before, orphans) AS (
    SELECT 'collection', (SELECT count(*) FROM collection_fragment), count(collection_id)
    FROM collection_fragment ANTI JOIN current_disposal USING (collection_id)
    UNION ALL
    SELECT 'disposal', (SELECT count(*) FROM current_disposal), count(collection_id)
    FROM current_disposal ANTI JOIN collection_fragment USING (collection_id)
)
SELECT *, rows_before - orphans AS rows_after FROM sides
