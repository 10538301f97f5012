SELECT coalesce(l.txn_id, r.txn_id) AS txn_id,
       CASE WHEN r.txn_id IS NULL THEN 'local_only' WHEN l.txn_id IS NULL THEN 'remote_only'
            ELSE 'different' END AS discrepancy,
       l.description AS local_description, l.amount AS local_amount,
       r.description AS remote_description, r.amount AS remote_amount
FROM local_ledger AS l FULL JOIN remote_ledger AS r ON l.txn_id = r.txn_id
WHERE l.txn_id IS NULL OR r.txn_id IS NULL
   OR l.description IS DISTINCT FROM r.description OR l.amount IS DISTINCT FROM r.amount
