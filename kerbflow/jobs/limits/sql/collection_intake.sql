WITH RECURSIVE checked AS (
    SELECT *,
           CASE WHEN (weight > 0) IS NOT TRUE OR collection_id IS NULL OR collector_id IS NULL
                     OR client_id IS NULL OR type_id IS NULL OR date_collected IS NULL
                THEN 'invalid'
                WHEN collector_id NOT IN (SELECT collector_id FROM collector)
                     OR client_id NOT IN (SELECT client_id FROM client)
                     OR type_id NOT IN (SELECT type_id FROM waste_type)
                THEN 'unknown_reference' END AS fault
    FROM (SELECT DISTINCT * FROM collection_change WHERE op = 'INSERT')
), screened AS (
    SELECT *,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN collection_id IN (SELECT collection_id FROM waste_collection)
                     OR row_number() OVER (PARTITION BY collection_id, fault ORDER BY change_id) > 1
                THEN 'duplicate' END AS refusal
    FROM checked
), requests AS (
    SELECT * FROM screened WHERE refusal IS NULL
), loads AS (
    SELECT collector_id, date_collected, sum(weight) AS stored FROM waste_collection GROUP BY ALL
), queue AS MATERIALIZED (
    SELECT change_id, weight, vehicle_capacity, coalesce(stored, 0) AS opening,
           min(change_id) OVER same_shift AS shift, row_number() OVER same_shift AS place
    FROM requests
    LEFT JOIN collector USING (collector_id)
    LEFT JOIN loads USING (collector_id, date_collected)
    WINDOW same_shift AS (PARTITION BY collector_id, date_collected ORDER BY change_id)
), weighed AS (
    SELECT *, (opening + weight)::DECIMAL(20, 2) AS attempted FROM queue WHERE place = 1
    UNION ALL
    SELECT queue.*,
           attempted - if(attempted > queue.vehicle_capacity, weighed.weight, 0) + queue.weight
    FROM weighed JOIN queue ON queue.shift = weighed.shift AND queue.place = weighed.place + 1
)
SELECT change_id, collection_id,
       coalesce(refusal, if(attempted > vehicle_capacity, 'over_capacity', 'accepted')) AS outcome,
       attempted AS attempted_total
FROM screened LEFT JOIN weighed USING (change_id)
