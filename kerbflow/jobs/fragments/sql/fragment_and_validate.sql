SELECT 'Collection_A' AS fragment, count(*) AS row_count,
       sum(collection_id % 97)::BIGINT AS checksum
FROM waste_collection WHERE collection_id % 2 = 0
UNION ALL
SELECT 'Collection_B', count(*), sum(collection_id % 97)::BIGINT
FROM waste_collection WHERE collection_id % 2 <> 0
UNION ALL
SELECT 'Collection_ALL', count(*), sum(collection_id % 97)::BIGINT
FROM waste_collection
