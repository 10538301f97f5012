WITH routed AS (
    SELECT *,
        CASE WHEN collection_id IS NULL OR weight_kg <= 0
               OR status NOT IN ('SCHEDULED', 'PENDING', 'COMPLETED', 'CANCELLED')
               OR waste_type NOT IN ('PLASTIC', 'PAPER', 'GLASS', 'METAL', 'ORGANIC', 'ELECTRONIC')
             THEN 'quarantine'
             WHEN collection_id % 2 = 0 THEN 'A'
             ELSE 'B' END AS destination
    FROM collection_fragment
)
SELECT destination, count(arrival_no) AS row_count, sum(collection_id % 97)::BIGINT AS checksum,
       sum(weight_kg) AS total_weight
FROM (SELECT unnest(['A', 'B', 'quarantine']) AS destination) LEFT JOIN routed USING (destination)
GROUP BY destination
