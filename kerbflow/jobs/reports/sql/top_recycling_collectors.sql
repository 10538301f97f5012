-- The mean is rounded in whole hundredths, since a decimal division would go through a double.
SELECT collector_id, full_name AS collector_name, area_zone,
       sum(weight) AS total_recycling_weight,
       count(DISTINCT collection_id) AS number_of_collections,
       (sign(sum(weight)) * (((abs(sum(weight)) * 200)::HUGEINT + count(*)) // (2 * count(*))))
           ::DECIMAL(18, 0) * 0.01 AS average_weight_per_collection
FROM waste_collection JOIN collector USING (collector_id) JOIN waste_type USING (type_id)
WHERE recyclable
GROUP BY collector_id, full_name, area_zone
