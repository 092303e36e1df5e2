-- The ten products most often in one basket (user and date) with each product.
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
),
items AS (
    SELECT DISTINCT user_key, date_key, product_key FROM fact
    WHERE event_type = 'purchase' AND user_key IS NOT NULL AND date_key IS NOT NULL AND product_key IS NOT NULL
),
pairs AS (
    SELECT a.product_key, b.product_key AS other_product_key, count(*) AS baskets
    FROM items a JOIN items b ON a.user_key = b.user_key AND a.date_key = b.date_key AND a.product_key <> b.product_key
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_key ORDER BY baskets DESC, other_product_key) AS rank FROM pairs
)
SELECT product_key, rank, other_product_key, baskets,
       baskets / (SELECT count(*) FROM items i WHERE i.product_key = ranked.product_key) AS share
FROM ranked WHERE rank <= 10
