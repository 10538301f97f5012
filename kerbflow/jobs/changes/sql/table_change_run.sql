WITH inserted AS (
    SELECT capacity, EXISTS (SELECT 1 FROM disposal WHERE disposal.plant_id = p.plant_id) AS used
    FROM processing_plant AS p WHERE capacity > 0
), cut AS (
    SELECT capacity - if(min(capacity) OVER () > 10000, 10000, 0) AS capacity, used FROM inserted
), trimmed AS (
    SELECT capacity - if(capacity > 150.50, 150.50, 0) AS capacity, used FROM cut
), cleared AS (
    SELECT * FROM trimmed WHERE (SELECT bool_or(used) FROM trimmed)
), judged (statement_no, operation, matched_rows, violating_rows) AS (
    SELECT 1, 'INSERT', count(*), 0 FROM inserted
    UNION ALL SELECT 2, 'UPDATE', count(*), count(*) FILTER (capacity <= 10000) FROM inserted
    UNION ALL SELECT 3, 'UPDATE', count(*), 0 FROM cut WHERE capacity > 150.50
    UNION ALL SELECT 4, 'DELETE', count(*), count(*) FILTER (used) FROM trimmed
    UNION ALL SELECT 5, 'DELETE', count(*), 0 FROM cleared WHERE NOT used
), afterwards (statement_no, capacity) AS (
    SELECT 1, capacity FROM inserted
    UNION ALL SELECT 2, capacity FROM cut
    UNION ALL SELECT 3, capacity FROM trimmed
    UNION ALL SELECT 4, capacity FROM cleared
    UNION ALL SELECT 5, capacity FROM cleared WHERE used
)
SELECT statement_no, operation, matched_rows, violating_rows, violating_rows = 0 AS applied,
       count(capacity) AS rows_after, coalesce(sum(capacity), 0)::DECIMAL(20, 2) AS total_capacity
FROM judged LEFT JOIN afterwards USING (statement_no)
GROUP BY statement_no, operation, matched_rows, violating_rows
