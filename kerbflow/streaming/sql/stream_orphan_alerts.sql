WITH arrivals (side, row_id, collection_id, seen_at) AS (
    SELECT 'collection', arrival_no, collection_id, received_at FROM collection_fragment
    UNION
    SELECT 'disposal', log_id, collection_id, changed_at
    FROM disposal_log WHERE op = 'INSERT' AND disposal_id IS NOT NULL
)
SELECT * FROM arrivals AS own
WHERE collection_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM arrivals AS other
    WHERE other.collection_id = own.collection_id AND other.side <> own.side
      AND other.seen_at BETWEEN own.seen_at - INTERVAL 168 HOURS
                            AND own.seen_at + INTERVAL 168 HOURS
)
