WITH judged AS (
    SELECT ledger, amount,
           CASE WHEN count(*) OVER (PARTITION BY txn_id) = 1 THEN 'rolled_back'
                WHEN count(*) OVER (PARTITION BY txn_id, description, amount) = 1 THEN 'disputed'
                ELSE 'kept' END AS outcome
    FROM (SELECT 'local' AS ledger, * FROM local_ledger
          UNION ALL SELECT 'remote', * FROM remote_ledger)
)
SELECT sides.ledger, outcomes.outcome, count(judged.ledger) AS deposits,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_amount
FROM (VALUES ('local'), ('remote')) AS sides (ledger)
CROSS JOIN (VALUES ('kept'), ('rolled_back'), ('disputed')) AS outcomes (outcome)
LEFT JOIN judged ON judged.ledger = sides.ledger AND judged.outcome = outcomes.outcome
GROUP BY sides.ledger, outcomes.outcome
