WITH current_disposal AS (
    SELECT * FROM disposal_log
    WHERE disposal_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY disposal_id ORDER BY log_id DESC) = 1 AND op <> 'DELETE'
)
SELECT (SELECT count(*) FROM collection_fragment JOIN current_disposal USING (collection_id))
           AS matched_pairs,
       (SELECT count(collection_id)
        FROM collection_fragment ANTI JOIN current_disposal USING (collection_id))
           AS orphaned_collections,
       (SELECT count(collection_id)
        FROM current_disposal ANTI JOIN collection_fragment USING (collection_id))
           AS orphaned_disposals
