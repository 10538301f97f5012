WITH stored AS (
    SELECT collector_id, collection_date, sum(weight_kg) AS day_total
    FROM collection_fragment
    WHERE status IS DISTINCT FROM 'SCHEDULED'
    GROUP BY ALL
)
SELECT arrival_no, coalesce(day_total, 0) AS stored_total,
       if(stored_total + weight_kg > 100, 1, 0) AS alert
FROM collection_fragment LEFT JOIN stored USING (collector_id, collection_date)
WHERE status = 'SCHEDULED'
