SELECT unnest([if(NOT entry.is_granted, 'waiting', 'held')]
              || if(entry.relation_name = 'local_transactions', ['on_table'], [])) AS listing,
       snapshot_id, pid, entry.locktype, entry.relation_name, entry.page_no, entry.tuple_no,
       entry.virtualtransaction, entry.lock_mode, entry.is_granted
FROM (SELECT snapshot_id, pid, unnest(lock_list) AS entry FROM session_snapshot)
WHERE entry IS NOT NULL
