-- The closure of each of the three states is derived afresh, and neighbouring ones are compared.
WITH RECURSIVE facts AS (
    SELECT DISTINCT state::INTEGER AS state, s, o
    FROM material_triple, range(3) states(state)
    WHERE (p = 'isA' OR state > 0 AND p IN ('isa', 'IsA')) AND s IS NOT NULL AND o IS NOT NULL
      AND NOT (state = 2 AND starts_with(s, 'PLASTIC') AND s <> 'PLASTIC')
), chains (state, material, passed) AS (
    SELECT state, s, [o] FROM facts
    UNION
    SELECT chains.state, material, list_append(passed, o)
    FROM chains JOIN facts ON facts.state = chains.state AND s = passed[-1]
    WHERE NOT list_contains(passed, o)
), pairs AS (
    SELECT state, material, passed[-1] AS inferred_category, min(len(passed))::INTEGER AS steps
    FROM chains GROUP BY ALL
)
SELECT change_no, material, inferred_category, steps_before, steps_after
FROM (SELECT state + 1 AS change_no, *, steps AS steps_before FROM pairs WHERE state < 2)
FULL JOIN (SELECT state AS change_no, *, steps AS steps_after FROM pairs WHERE state > 0)
USING (change_no, material, inferred_category)
WHERE steps_before IS DISTINCT FROM steps_after
