-- Sorting the chains of command as lists puts every leader just before their team.
WITH RECURSIVE chains (collector_id, path) AS (
    SELECT collector_id, [collector_id] FROM collector WHERE parent_id IS NULL
    UNION ALL
    SELECT c.collector_id, list_append(path, c.collector_id)
    FROM chains JOIN collector AS c ON c.parent_id = chains.collector_id
), teams AS (
    SELECT collector_id, count(*) AS team_size
    FROM (SELECT unnest(path) AS collector_id FROM chains) GROUP BY ALL
)
SELECT collector_id, path[1] AS root_leader, (len(path) - 1)::INTEGER AS depth,
       row_number() OVER (ORDER BY path) AS first_position,
       first_position + team_size - 1 AS last_position
FROM chains JOIN teams USING (collector_id)
