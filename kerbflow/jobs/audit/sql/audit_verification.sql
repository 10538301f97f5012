WITH current_disposal AS (
    SELECT * FROM disposal_log
    WHERE disposal_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY disposal_id ORDER BY log_id DESC) = 1 AND op <> 'DELETE'
), statements AS (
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
SELECT *, current_total - last_aft_total AS drift
FROM (
    SELECT (SELECT count(*) FROM current_disposal) AS current_total,
           count(*) FILTER (audited) AS audit_records,
           count(*) FILTER (NOT audited) AS unaudited_statements,
           max(statement_id) FILTER (audited) AS last_statement_id,
           arg_max(aft_total, statement_id) FILTER (audited) AS last_aft_total
    FROM totals
)
