SELECT arrival_no, collection_id, collection_date,
       if(updated, 'CANCELLED', status) AS status, updated
FROM (
    SELECT *, (status = 'SCHEDULED' AND collection_date < DATE '2024-06-30') IS TRUE AS updated
    FROM collection_fragment
)
