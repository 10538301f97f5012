WITH RECURSIVE links AS (
    SELECT DISTINCT parent_id, child_id FROM category_hier WHERE parent_id IS NOT NULL
), routes (waste_type, node_id, depth, path, pickup_count) AS (
    SELECT waste_type, waste_type, 0, [waste_type], count(*)
    FROM collection_fragment WHERE waste_type IS NOT NULL GROUP BY waste_type
    UNION ALL
    SELECT waste_type, parent_id, depth + 1, list_append(path, parent_id), pickup_count
    FROM routes JOIN links ON child_id = node_id
    WHERE NOT list_contains(path, parent_id)
)
SELECT * FROM routes
