SELECT collection_id, if(collection_id % 2 = 0, 'A', 'B') AS node,
       sent.node <> if(collection_id % 2 = 0, 'A', 'B') AS moved,
       count(*) OVER (PARTITION BY collection_id) - 1 AS rows_dropped,
       arrival_no, client_id, collector_id, collection_date, weight_kg, waste_type, status
FROM collection_fragment AS sent
WHERE collection_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY collection_id ORDER BY arrival_no) = 1
