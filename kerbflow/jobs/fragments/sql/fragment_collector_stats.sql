SELECT collector_id, 'Node_' || node AS source_node, count(*) AS collection_count,
       avg(weight_kg) AS avg_weight,
       string_agg(waste_type, ', ' ORDER BY waste_type) AS waste_types
FROM collection_fragment
WHERE node IN ('A', 'B')
GROUP BY ALL
