WITH requests AS (
    SELECT *, entry.is_granted AS granted,
           dense_rank() OVER (
               ORDER BY entry.locktype, entry.database_oid, entry.relation_name, entry.page_no,
                        entry.tuple_no, entry.virtualxid, entry.transactionid, entry.classid,
                        entry.objid, entry.objsubid) AS resource
    FROM (SELECT * EXCLUDE (lock_list), unnest(lock_list) AS entry FROM session_snapshot)
    WHERE entry.locktype IS NOT NULL
)
SELECT snapshot_id, waiter.pid AS blocked_pid, waiter.usename AS blocked_user,
       other.pid AS blocking_pid, other.usename AS blocking_user,
       waiter.query_text AS blocked_statement, other.query_text AS blocking_statement,
       waiter.application_name AS blocked_application,
       other.application_name AS blocking_application, other.granted AS blocking_granted
FROM requests AS waiter JOIN requests AS other USING (snapshot_id, resource)
WHERE NOT waiter.granted AND waiter.pid <> other.pid
