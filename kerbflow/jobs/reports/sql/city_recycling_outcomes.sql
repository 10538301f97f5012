WITH pickups AS (
    SELECT city, category, weight, recyclable,
           collection_id IN (SELECT collection_id FROM disposal) AS disposed,
           collection_id IN (SELECT collection_id FROM disposal WHERE status = 'Completed') AS done
    FROM waste_collection JOIN client USING (client_id) JOIN waste_type USING (type_id)
    WHERE weight > 0
)
SELECT city, category, sum(weight) AS collected_weight,
       coalesce(sum(weight) FILTER (recyclable), 0) AS recyclable_weight,
       coalesce(sum(weight) FILTER (recyclable AND done), 0) AS recycled_weight,
       coalesce(sum(weight) FILTER (NOT disposed), 0) AS undisposed_weight,
       recycled_weight::DOUBLE / collected_weight::DOUBLE AS recycling_rate
FROM pickups
GROUP BY city, category
