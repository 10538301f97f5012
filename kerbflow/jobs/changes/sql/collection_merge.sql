WITH deciding AS (
    SELECT * FROM collection_change
    WHERE collection_id IS NOT NULL
      AND (op = 'DELETE'
           OR op IN ('INSERT', 'UPDATE') AND weight > 0 AND collector_id IS NOT NULL
              AND client_id IS NOT NULL AND type_id IS NOT NULL AND date_collected IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY collection_id ORDER BY change_id DESC) = 1
)
SELECT collection_id, collector_id, client_id, type_id, date_collected, weight,
       change_id AS last_change_id
FROM deciding
WHERE op <> 'DELETE'
UNION ALL
SELECT *, NULL FROM waste_collection ANTI JOIN deciding USING (collection_id)
