SELECT client_id, date_trunc('month', date_collected)::DATE AS month_start, category,
       count(*) AS collections, sum(weight) AS total_weight,
       round(sum(weight::DECIMAL(20, 2) * unit_cost), 2) AS total_cost
FROM waste_collection JOIN client USING (client_id) JOIN waste_type USING (type_id)
WHERE weight > 0
GROUP BY ALL
