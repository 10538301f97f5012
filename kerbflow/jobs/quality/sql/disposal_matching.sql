WITH per_collection AS (
    SELECT collection_id, count(disposal_id) AS disposals
    FROM waste_collection LEFT JOIN disposal USING (collection_id)
    GROUP BY collection_id
)
SELECT coalesce(sum(disposals), 0)::BIGINT AS matched_pairs,
       (SELECT count(*) FROM disposal ANTI JOIN waste_collection USING (collection_id))
           AS disposals_without_collection,
       count(*) FILTER (disposals = 0) AS collections_without_disposal,
       count(*) FILTER (disposals = 1) AS collections_with_one,
       count(*) FILTER (disposals > 1) AS collections_with_several
FROM per_collection
