WITH RECURSIVE chains (member, chain) AS (
    SELECT collector_id, [collector_id] FROM collector WHERE parent_id IS NULL
    UNION ALL
    SELECT collector_id, list_append(chain, collector_id)
    FROM chains JOIN collector ON parent_id = member
)
SELECT leader AS collector_id, count(DISTINCT member) AS team_size,
       count(collection_id) AS team_collections, coalesce(sum(weight), 0) AS team_weight
FROM (SELECT member, unnest(chain) AS leader FROM chains)
LEFT JOIN waste_collection ON collector_id = member
GROUP BY leader
