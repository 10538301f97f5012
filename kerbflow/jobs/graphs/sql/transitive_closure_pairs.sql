-- A shortest chain repeats no term, except that it may end where it began.
WITH RECURSIVE facts AS (
    SELECT s, o FROM material_triple WHERE p = 'isA' AND s IS NOT NULL AND o IS NOT NULL
), chains (material, passed) AS (
    SELECT s, [o] FROM facts
    UNION
    SELECT material, list_append(passed, o) FROM chains JOIN facts ON s = passed[-1]
    WHERE NOT list_contains(passed, o)
)
SELECT material, passed[-1] AS inferred_category, min(len(passed))::INTEGER AS min_steps
FROM chains
GROUP BY ALL
