WITH RECURSIVE facts AS (
    SELECT s, o FROM material_triple WHERE p = 'isA' AND s IS NOT NULL AND o IS NOT NULL
), chains (terms) AS (
    SELECT [s, o] FROM facts WHERE s <> o
    UNION ALL
    SELECT list_append(terms, o) FROM chains JOIN facts ON s = terms[-1]
    WHERE NOT list_contains(terms, o)
)
SELECT 'Inference consistency check' AS check_type,
       count(DISTINCT terms[1]) AS distinct_materials,
       count(DISTINCT terms[-1]) AS distinct_categories,
       max(len(terms) - 1)::INTEGER AS max_inference_depth,
       count(*) AS total_inferences
FROM chains
