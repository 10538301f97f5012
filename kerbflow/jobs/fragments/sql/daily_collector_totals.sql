SELECT collection_date, collector_id, sum(weight_kg) AS daily_total, count(*) AS collection_count
FROM collection_fragment
WHERE collection_date IS NOT NULL
GROUP BY ALL
