-- Each statement and its retry end in the same table, with or without a refusal. Stage s is the
-- state after the pair s, and a refused first try still shows the stage before.
WITH offered AS (
    SELECT collection_id, collector_id, date_collected, weight, vehicle_capacity,
           (sum(weight) OVER shift > vehicle_capacity) IS TRUE AS violates
    FROM waste_collection JOIN collector USING (collector_id)
    SEMI JOIN client USING (client_id) SEMI JOIN waste_type USING (type_id)
    WHERE weight > 0
    WINDOW shift AS (PARTITION BY collector_id, date_collected)
), raised AS (
    SELECT collection_id, date_collected, weight < 100 AS matched,
           (sum(greatest(weight, 100)) OVER shift > vehicle_capacity) IS TRUE AS too_heavy,
           if(too_heavy, weight, greatest(weight, 100)) AS new_weight
    FROM offered WHERE NOT violates
    WINDOW shift AS (PARTITION BY collector_id, date_collected)
), plants AS (
    SELECT plant_id, capacity FROM processing_plant WHERE capacity > 0
), loads AS (
    SELECT date_collected, new_weight,
           sum(new_weight) OVER (PARTITION BY plant_id) >= capacity AS violates
    FROM disposal JOIN raised USING (collection_id) JOIN plants USING (plant_id)
    WHERE status IN ('Pending', 'Processing', 'Completed', 'Failed')
), tries (stage, matched, violating) AS (
    SELECT 1, count(*), count(*) FILTER (violates) FROM offered
    UNION ALL SELECT 2, count(*), count(*) FILTER (too_heavy) FROM raised WHERE matched
    UNION ALL SELECT 3, count(*), count(*) FILTER (violates) FROM loads
), statements (statement_no, matched_rows, violating_rows, reached) AS (
    SELECT 2 * stage - 1, matched, violating, stage - (violating > 0)::INTEGER FROM tries
    UNION ALL SELECT 2 * stage, if(violating > 0, matched - violating, 0), 0, stage FROM tries
    UNION ALL SELECT 7, count(*), 0, 4 FROM raised WHERE date_collected < DATE '2024-01-15'
), collections (stage, weight) AS (
    SELECT 1, weight FROM offered WHERE NOT violates
    UNION ALL SELECT unnest([2, 3]), new_weight FROM raised
    UNION ALL SELECT 4, new_weight FROM raised WHERE date_collected >= DATE '2024-01-15'
)
SELECT statement_no, matched_rows, violating_rows, violating_rows = 0 AS applied,
       (SELECT count(*) FROM collections WHERE stage = reached) AS collection_rows,
       (SELECT coalesce(sum(weight), 0) FROM collections WHERE stage = reached
       )::DECIMAL(20, 2) AS total_weight,
       (SELECT count(*) FROM loads WHERE NOT violates
          AND (reached = 3 OR reached = 4 AND date_collected >= DATE '2024-01-15')
       ) AS disposal_rows,
       ((SELECT coalesce(sum(capacity), 0) FROM plants)
        - (SELECT coalesce(sum(new_weight), 0) FROM loads WHERE NOT violates AND reached >= 3)
       )::DECIMAL(20, 2) AS total_capacity
FROM statements
