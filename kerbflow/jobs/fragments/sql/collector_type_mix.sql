SELECT collector_id, count(*) AS collections, sum(weight_kg) AS total_weight,
       string_agg(DISTINCT waste_type, ', ' ORDER BY waste_type) AS waste_types
FROM collection_fragment
GROUP BY ALL
