SELECT city, date_collected, count(*) AS number_of_collections, sum(weight) AS total_waste_collected
FROM waste_collection JOIN client USING (client_id)
GROUP BY ALL
