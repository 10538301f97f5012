WITH listed AS (
    SELECT collector_id, count(*) AS pairs
    FROM collection_fragment AS a JOIN collection_fragment AS b USING (collector_id)
    WHERE a.node = 'A' AND b.node = 'B' AND (a.weight_kg > 15 OR b.weight_kg > 20)
    GROUP BY collector_id
)
SELECT collector_id,
       count(*) FILTER (node = 'A') AS local_rows,
       count(*) FILTER (node = 'B') AS remote_rows,
       count(*) FILTER (node = 'A' AND weight_kg > 15) AS heavy_local,
       count(*) FILTER (node = 'B' AND weight_kg > 20) AS heavy_remote,
       coalesce(max(pairs), 0) AS pairs
FROM collection_fragment LEFT JOIN listed USING (collector_id)
WHERE collector_id IS NOT NULL
GROUP BY collector_id
