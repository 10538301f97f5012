SELECT city, sum(weight) AS total_waste_collected, count(*) AS number_of_collections
FROM waste_collection JOIN client USING (client_id)
GROUP BY city
