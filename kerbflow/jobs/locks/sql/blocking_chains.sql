WITH RECURSIVE requests AS (
    SELECT *, entry.is_granted AS granted,
           dense_rank() OVER (
               ORDER BY entry.locktype, entry.database_oid, entry.relation_name, entry.page_no,
                        entry.tuple_no, entry.virtualxid, entry.transactionid, entry.classid,
                        entry.objid, entry.objsubid) AS resource
    FROM (SELECT * EXCLUDE (lock_list), unnest(lock_list) AS entry FROM session_snapshot)
    WHERE entry.locktype IS NOT NULL
), waits AS (
    SELECT DISTINCT snapshot_id, waiter.pid, holder.pid AS blocker
    FROM requests AS waiter JOIN requests AS holder USING (snapshot_id, resource)
    WHERE NOT waiter.granted AND holder.granted AND waiter.pid <> holder.pid
), reaches AS (
    SELECT * FROM waits
    UNION
    SELECT reaches.snapshot_id, reaches.pid, waits.blocker
    FROM reaches
    JOIN waits ON waits.snapshot_id = reaches.snapshot_id AND waits.pid = reaches.blocker
)
SELECT snapshot_id, pid, count(*) FILTER (blocker <> pid) AS blocker_count,
       min(blocker) FILTER (is_waiting IS NULL) AS head_pid, bool_or(blocker = pid) AS deadlocked
FROM reaches
LEFT JOIN (SELECT DISTINCT snapshot_id, pid AS blocker, true AS is_waiting FROM waits)
    USING (snapshot_id, blocker)
GROUP BY snapshot_id, pid
