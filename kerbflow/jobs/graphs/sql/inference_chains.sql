WITH RECURSIVE facts AS (
    SELECT s, o FROM material_triple WHERE p = 'isA' AND s IS NOT NULL AND o IS NOT NULL
), chains (terms) AS (
    SELECT [s, o] FROM facts
    UNION ALL
    SELECT list_append(terms, o) FROM chains JOIN facts ON s = terms[-1] WHERE len(terms) <= 5
)
SELECT terms[1] AS material, terms[2] AS direct_category, terms[-1] AS inferred_category,
       (len(terms) - 1)::INTEGER AS inference_steps,
       array_to_string(terms, ' → ') AS inference_chain
FROM chains
