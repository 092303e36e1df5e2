-- Purchases, units and revenue per date and product category.
WITH stg AS (
    SELECT event_id, user_key, product_key, event_type, quantity, amount,
           make_timestamp(event_ts * 1000) AS event_timestamp,
           CAST(make_timestamp(event_ts * 1000) AS DATE) AS event_date
    FROM landed_events
),
fact AS (
    SELECT DISTINCT event_id, user_key, product_key, event_date AS date_key, event_type, quantity, amount,
           event_timestamp AS event_ts
    FROM stg
)
SELECT date_key,
       CASE WHEN product_key % 4 = 0 THEN 'Electronics' WHEN product_key % 3 = 0 THEN 'Apparel'
            WHEN product_key % 3 = 1 THEN 'Home' ELSE 'Toys' END AS category,
       count(*) AS purchases,
       CAST(sum(quantity) AS BIGINT) AS units,
       sum(amount) FILTER (WHERE NOT isnan(amount)) AS revenue
FROM fact WHERE event_type = 'purchase' AND date_key IS NOT NULL
GROUP BY 1, 2
