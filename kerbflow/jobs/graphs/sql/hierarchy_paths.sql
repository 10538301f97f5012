WITH RECURSIVE paths (path) AS (
    SELECT [child_id] FROM category_hier WHERE parent_id IS NULL AND child_id IS NOT NULL
    UNION ALL
    SELECT list_append(path, child_id) FROM paths JOIN category_hier ON parent_id = path[-1]
    WHERE NOT list_contains(path, child_id)
)
SELECT DISTINCT path[-1] AS node_id, path[1] AS root_id, (len(path) - 1)::INTEGER AS depth, path
FROM paths
