WITH RECURSIVE links AS (
    SELECT parent_id, child_id FROM category_hier WHERE child_id IS NOT NULL
), reached (node_id) AS (
    SELECT child_id FROM links WHERE parent_id IS NULL
    UNION
    SELECT child_id FROM reached JOIN links ON parent_id = node_id
), subtrees (node_id, member) AS (
    SELECT node_id, node_id FROM reached
    UNION
    SELECT node_id, child_id FROM subtrees JOIN links ON parent_id = member
)
SELECT node_id, count(DISTINCT client_id) FILTER (member = node_id) AS own_clients,
       count(DISTINCT client_id) AS subtree_clients
FROM subtrees LEFT JOIN collection_fragment ON waste_type = member
GROUP BY node_id
