WITH RECURSIVE chains (member, chain) AS (
    SELECT collector_id, [collector_id] FROM collector WHERE parent_id IS NULL
    UNION ALL
    SELECT collector_id, list_append(chain, collector_id)
    FROM chains JOIN collector ON parent_id = member
)
SELECT collector_id, parent_id, count(collection_id) AS collection_count,
       coalesce(sum(weight), 0) AS total_weight
FROM collector LEFT JOIN waste_collection USING (collector_id)
WHERE collector_id NOT IN (SELECT member FROM chains)
GROUP BY ALL
