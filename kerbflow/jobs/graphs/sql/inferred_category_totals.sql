WITH RECURSIVE facts AS (
    SELECT s, o FROM material_triple WHERE p = 'isA' AND s IS NOT NULL AND o IS NOT NULL
), inferred (waste_type, category, steps) AS (
    SELECT s, o, 1 FROM facts
    UNION
    SELECT waste_type, o, steps + 1 FROM inferred JOIN facts ON s = category WHERE steps < 5
)
SELECT category, count(*) AS pickup_count, sum(weight_kg) AS total_weight,
       count(DISTINCT collector_id) AS collector_count
FROM collection_fragment
JOIN (SELECT DISTINCT waste_type, category FROM inferred) USING (waste_type)
GROUP BY category
