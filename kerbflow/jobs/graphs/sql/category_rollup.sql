WITH RECURSIVE paths (path) AS (
    SELECT [child_id] FROM category_hier WHERE parent_id IS NULL AND child_id IS NOT NULL
    UNION ALL
    SELECT list_append(path, child_id) FROM paths JOIN category_hier ON parent_id = path[-1]
    WHERE NOT list_contains(path, child_id)
), own AS (
    SELECT waste_type, count(collection_id) AS collections FROM collection_fragment GROUP BY ALL
)
SELECT path[-1] AS node_id, path[1] AS root_id, (len(path) - 1)::INTEGER AS depth,
       array_to_string(path, ' -> ') AS hierarchy_path, count(*) AS path_copies,
       coalesce(sum(collections), 0)::BIGINT AS collection_count
FROM paths LEFT JOIN own ON waste_type = path[-1]
GROUP BY path
