SELECT * EXCLUDE (node, received_at)
FROM collection_fragment
WHERE node = 'B'
ORDER BY collection_id NULLS LAST, arrival_no
LIMIT 5
