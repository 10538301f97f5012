WITH members (collection_id, is_pickup, bad) AS (
    SELECT collection_id, true,
           weight_kg <= 0 OR status NOT IN ('SCHEDULED', 'PENDING', 'COMPLETED', 'CANCELLED')
           OR waste_type NOT IN ('PLASTIC', 'PAPER', 'GLASS', 'METAL', 'ORGANIC', 'ELECTRONIC')
    FROM collection_fragment
    UNION ALL
    SELECT collection_id, false,
           facility IS NULL
           OR disposal_method NOT IN ('LANDFILL', 'RECYCLING', 'COMPOST', 'INCINERATION')
    FROM (SELECT DISTINCT * FROM disposal_log)
    WHERE op = 'INSERT' AND disposal_id IS NOT NULL
)
SELECT collection_id,
       count(*) FILTER (is_pickup) AS collection_rows,
       count(*) FILTER (NOT is_pickup) AS disposal_rows,
       CASE WHEN bool_or(bad) THEN 'rolled_back'
            WHEN count(DISTINCT is_pickup) = 1 THEN 'incomplete'
            ELSE 'committed' END AS outcome
FROM members
WHERE collection_id IS NOT NULL
GROUP BY collection_id
