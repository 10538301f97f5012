WITH screened AS (
    SELECT DISTINCT change_id, collection_id, CASE
        WHEN collection_id IS NULL OR collector_id IS NULL OR client_id IS NULL OR type_id IS NULL
          OR date_collected IS NULL OR (weight > 0) IS NOT TRUE THEN 'invalid'
        WHEN collector_id NOT IN (SELECT collector_id FROM collector)
          OR client_id NOT IN (SELECT client_id FROM client)
          OR type_id NOT IN (SELECT type_id FROM waste_type) THEN 'unknown_reference'
    END AS refusal
    FROM collection_change WHERE op = 'INSERT'
)
SELECT change_id, collection_id, CASE
    WHEN refusal IS NOT NULL THEN refusal
    WHEN collection_id IN (SELECT collection_id FROM waste_collection)
      OR change_id > min(change_id) OVER (PARTITION BY collection_id, refusal) THEN 'duplicate'
    ELSE 'accepted'
END AS outcome
FROM screened
