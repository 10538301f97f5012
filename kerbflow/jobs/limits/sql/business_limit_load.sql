WITH RECURSIVE screened AS (
    SELECT *,
           CASE WHEN invalid THEN 'invalid'
                WHEN row_number() OVER (PARTITION BY collection_id, invalid ORDER BY arrival_no) > 1
                THEN 'duplicate' END AS refusal
    FROM (SELECT *, (collection_id IS NULL OR weight_kg <= 0) IS TRUE AS invalid
          FROM collection_fragment)
), queue AS (
    SELECT arrival_no, weight_kg, min(arrival_no) OVER same_day AS day,
           row_number() OVER same_day AS place
    FROM screened
    WHERE refusal IS NULL AND weight_kg IS NOT NULL
      AND collector_id IS NOT NULL AND collection_date IS NOT NULL
    WINDOW same_day AS (PARTITION BY collector_id, collection_date ORDER BY arrival_no)
), weighed AS (
    SELECT *, weight_kg::DECIMAL(20, 2) AS attempted FROM queue WHERE place = 1
    UNION ALL
    SELECT queue.*, attempted - if(attempted > 100, weighed.weight_kg, 0) + queue.weight_kg
    FROM weighed JOIN queue ON queue.day = weighed.day AND queue.place = weighed.place + 1
)
SELECT arrival_no, collection_id,
       coalesce(refusal, if(coalesce(attempted, weight_kg) > 100, 'over_limit', 'accepted'))
           AS outcome,
       if(refusal IS NULL, coalesce(attempted, weight_kg), NULL) AS attempted_total
FROM screened LEFT JOIN (SELECT arrival_no, attempted FROM weighed) USING (arrival_no)
