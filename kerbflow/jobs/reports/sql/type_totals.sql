SELECT type_id, count(*) AS num_collections, sum(weight) AS total_weight
FROM waste_collection
GROUP BY type_id
