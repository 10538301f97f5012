WITH pickups AS (
    SELECT * FROM collection_fragment WHERE node = 'A' AND collection_id IS NOT NULL
    QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY collection_id)
), raised AS (
    SELECT weight_kg, weight_kg < 25 AS matched,
           collector_id IS NOT NULL AND collection_date IS NOT NULL
           AND sum(if(weight_kg < 25, 25, weight_kg))
               OVER (PARTITION BY collector_id, collection_date) > 100 AS too_heavy
    FROM pickups
), weights AS (
    SELECT count(*) AS stored, count(*) FILTER (matched) AS light,
           count(*) FILTER (matched AND too_heavy) AS blocked,
           coalesce(sum(weight_kg), 0) AS old_total,
           coalesce(sum(if(matched AND NOT too_heavy, 25, weight_kg)), 0) AS new_total
    FROM raised
), logged AS (
    SELECT DISTINCT log_id, disposal_method, facility IS NOT NULL
           AND (disposal_method IN ('LANDFILL', 'RECYCLING', 'COMPOST', 'INCINERATION'))
               IS NOT FALSE AS passes
    FROM disposal_log WHERE op = 'INSERT' AND disposal_id IS NOT NULL
), disposals AS (
    SELECT count(*) FILTER (passes) AS good, count(*) FILTER (NOT passes) AS bad,
           count(*) FILTER (passes AND disposal_method = 'LANDFILL') AS buried
    FROM logged
), triples AS (
    SELECT count(*) AS facts, count(*) FILTER (s IS NULL OR p IS NULL OR o IS NULL) AS broken
    FROM material_triple
), statements AS (
    SELECT unnest([1, 2, 3, 4, 5, 6]) AS statement_no,
           unnest([light, if(blocked > 0, light - blocked, 0), good + bad, if(bad > 0, good, 0),
                   buried, broken]) AS matched_rows,
           unnest([blocked, 0, bad, 0, 0, 0]) AS violating_rows,
           unnest([stored, stored, if(bad > 0, 0, good), good, good - buried, facts - broken]
           ) AS rows_after,
           old_total, new_total
    FROM weights, disposals, triples
)
SELECT statement_no, matched_rows, violating_rows, violating_rows = 0 AS applied, rows_after,
       if(statement_no = 1 AND NOT applied, old_total, new_total)::DECIMAL(20, 2) AS total_weight,
       count(*) FILTER (violating_rows = 0 AND statement_no BETWEEN 3 AND 5)
           OVER (ORDER BY statement_no) AS audit_rows
FROM statements
