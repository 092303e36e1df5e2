-- Viewers, cart adders and buyers per product, and view-to-buy conversion.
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
SELECT product_key, viewers, carters, buyers,
       CASE WHEN viewers > 0 THEN CAST(buyers AS DOUBLE) / viewers END AS view_to_buy
FROM (
    SELECT product_key,
           count(DISTINCT user_key) FILTER (WHERE event_type = 'page_view') AS viewers,
           count(DISTINCT user_key) FILTER (WHERE event_type = 'add_to_cart') AS carters,
           count(DISTINCT user_key) FILTER (WHERE event_type = 'purchase') AS buyers
    FROM fact
    WHERE product_key IS NOT NULL AND event_type IN ('page_view', 'add_to_cart', 'purchase')
    GROUP BY product_key
)
