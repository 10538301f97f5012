WITH requests AS (
    SELECT DISTINCT change_id, op, COLUMNS(* EXCLUDE (change_id, op, requested_at)) IS NULL AS '\0'
    FROM collection_change
    WHERE op IN ('INSERT', 'UPDATE')
)
SELECT change_id, column_name, op
FROM (UNPIVOT requests ON COLUMNS(* EXCLUDE (change_id, op)) INTO NAME column_name VALUE missing)
WHERE missing
