SELECT o_orderstatus AS status, count(*) AS transaction_count,
       avg(TRY_CAST(o_totalprice::VARCHAR AS DECIMAL(10, 2))) AS avg_amount
FROM orders
GROUP BY ALL
