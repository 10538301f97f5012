WITH RECURSIVE chains (member, chain) AS (
    SELECT collector_id, [collector_id] FROM collector WHERE parent_id IS NULL
    UNION ALL
    SELECT collector_id, list_append(chain, collector_id)
    FROM chains JOIN collector ON parent_id = member
)
SELECT member AS collector_id, chain[1] AS root_leader, (len(chain) - 1)::INTEGER AS depth,
       array_to_string(chain, ' -> ') AS team_hierarchy,
       count(collection_id) AS managed_collections,
       coalesce(sum(weight_kg), 0) AS total_managed_weight
FROM chains LEFT JOIN collection_fragment ON collector_id = member
GROUP BY member, chain
