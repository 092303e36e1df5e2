-- Product dimension derived from each observed key (remainder takes the dividend's sign).
SELECT product_key,
       'PROD-' || CAST(product_key AS VARCHAR) AS product_id,
       'Product ' || CAST(product_key AS VARCHAR) AS product_name,
       CASE WHEN product_key % 4 = 0 THEN 'Electronics'
            WHEN product_key % 3 = 0 THEN 'Apparel'
            WHEN product_key % 3 = 1 THEN 'Home'
            ELSE 'Toys' END AS category,
       CAST(CAST(product_key AS BIGINT) * 10 AS DECIMAL(14, 1)) AS price
FROM (SELECT DISTINCT product_key FROM landed_events)
