WITH statements AS (
    SELECT statement_id, arg_min(op, log_id) AS op, arg_min(changed_at, log_id) AS changed_at,
           arg_min(audited, log_id) AS audited, count(disposal_id) AS rows_affected
    FROM (SELECT DISTINCT * FROM disposal_log)
    GROUP BY statement_id
), totals AS (
    SELECT *,
           sum(rows_affected * CASE op WHEN 'INSERT' THEN 1 WHEN 'DELETE' THEN -1 ELSE 0 END)
               OVER (ORDER BY statement_id)::BIGINT AS aft_total
    FROM statements
)
SELECT row_number() OVER (ORDER BY statement_id) AS audit_id, statement_id,
       lag(aft_total) OVER (ORDER BY statement_id) AS bef_total, aft_total, changed_at,
       'DISPOSAL_TOTALS' AS key_col, op AS operation_type, rows_affected
FROM totals
WHERE audited
