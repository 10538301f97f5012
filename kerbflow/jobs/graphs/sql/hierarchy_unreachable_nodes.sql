WITH RECURSIVE reached (node) AS (
    SELECT child_id FROM category_hier WHERE parent_id IS NULL AND child_id IS NOT NULL
    UNION
    SELECT child_id FROM reached JOIN category_hier ON parent_id = node WHERE child_id IS NOT NULL
), mentions (node_id, is_child) AS (
    SELECT unnest([child_id, parent_id]), unnest([true, false])
    FROM category_hier
    WHERE child_id IS NOT NULL
)
SELECT node_id, bool_or(is_child) AS has_parent,
       (SELECT count(collection_id) FROM collection_fragment WHERE waste_type = node_id)
           AS collection_count
FROM mentions ANTI JOIN reached ON node = node_id
WHERE node_id IS NOT NULL
GROUP BY node_id
