WITH reweighed AS (
    SELECT date_collected, collection_id = max(collection_id) OVER () AS matched,
           if(matched, 20.00, weight) AS new_weight
    FROM waste_collection
), moved AS (
    SELECT date_collected, new_weight,
           date_collected BETWEEN DATE '2024-01-29' AND DATE '2024-01-31' AS is_moved,
           if(is_moved, DATE '2024-02-01', date_collected) AS new_date
    FROM reweighed
), fates (statement_no, matched, day_before, day_after, weight) AS (
    SELECT 1, matched, date_collected, date_collected, new_weight FROM reweighed
    UNION ALL SELECT 2, is_moved, date_collected, new_date, new_weight FROM moved
    UNION ALL SELECT 3, new_date < DATE '2023-08-15', new_date,
                     if(new_date < DATE '2023-08-15', NULL, new_date), new_weight FROM moved
), sightings AS (
    SELECT statement_no, matched, day_before AS day, false AS afterwards, weight FROM fates
    UNION ALL SELECT statement_no, matched, day_after, true, weight FROM fates
)
SELECT statement_no, date_trunc('month', day)::DATE AS month_start,
       count(*) FILTER (matched AND NOT afterwards) AS matched_rows,
       count(*) FILTER (afterwards) AS rows_after,
       coalesce(sum(weight) FILTER (afterwards), 0)::DECIMAL(20, 2) AS total_weight,
       bool_or(matched) AS rewritten
FROM sightings
WHERE day IS NOT NULL
GROUP BY ALL
