SELECT arrival_no, collection_id,
       if(weight_kg <= 0, ['chk_weight_positive'], [])
       || if(status NOT IN ('SCHEDULED', 'PENDING', 'COMPLETED', 'CANCELLED'),
             ['chk_valid_status'], [])
       || if(waste_type NOT IN ('PLASTIC', 'PAPER', 'GLASS', 'METAL', 'ORGANIC', 'ELECTRONIC'),
             ['chk_valid_waste_type'], []) AS reasons
FROM collection_fragment
WHERE len(reasons) > 0
