SELECT city, type_name, count(*) AS total_collections, sum(weight) AS total_weight
FROM waste_collection JOIN client USING (client_id) JOIN waste_type USING (type_id)
GROUP BY ALL
