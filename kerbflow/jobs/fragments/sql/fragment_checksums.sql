WITH fragments (fragment, node) AS (
    VALUES ('Collection_A', 'A'), ('Collection_B', 'B'),
           ('Collection_ALL', 'A'), ('Collection_ALL', 'B')
)
SELECT fragment, count(arrival_no) AS row_count, sum(collection_id % 97)::BIGINT AS checksum,
       count(DISTINCT collection_id) AS distinct_ids,
       count(*) FILTER ((node = 'A') <> (collection_id % 2 = 0)) AS misplaced_rows
FROM fragments LEFT JOIN collection_fragment USING (node)
GROUP BY fragment
