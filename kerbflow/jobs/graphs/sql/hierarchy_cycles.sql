WITH RECURSIVE trips (origin, passed) AS (
    SELECT parent_id, [child_id] FROM category_hier WHERE child_id IS NOT NULL
    UNION
    SELECT origin, list_append(passed, child_id)
    FROM trips JOIN category_hier ON parent_id = passed[-1]
    WHERE NOT list_contains(passed, child_id)
), pairs AS (
    SELECT origin, passed[-1] AS target, min(len(passed)) AS steps FROM trips GROUP BY ALL
)
SELECT there.origin AS node_id, min(there.target) AS cycle_group, count(*) AS group_size,
       (min(there.steps) FILTER (there.origin = there.target))::INTEGER AS shortest_cycle
FROM pairs AS there JOIN pairs AS back ON back.origin = there.target AND back.target = there.origin
GROUP BY there.origin
