WITH RECURSIVE reached (node) AS (
    SELECT child_id FROM category_hier WHERE parent_id IS NULL AND child_id IS NOT NULL
    UNION
    SELECT child_id FROM reached JOIN category_hier ON parent_id = node WHERE child_id IS NOT NULL
), subtrees (node_id, member) AS (
    SELECT node, node FROM reached
    UNION
    SELECT node_id, child_id FROM subtrees JOIN category_hier ON parent_id = member
    WHERE child_id IS NOT NULL
)
SELECT node_id, count(DISTINCT member) AS subtree_nodes, count(collection_id) AS collection_count,
       coalesce(sum(weight_kg), 0) AS total_weight
FROM subtrees LEFT JOIN collection_fragment ON waste_type = member
GROUP BY node_id
