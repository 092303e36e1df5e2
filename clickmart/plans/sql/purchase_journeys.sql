-- Views and carts of a product that led to each of a user's purchases of it.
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
events AS (
    SELECT * FROM fact WHERE user_key IS NOT NULL AND product_key IS NOT NULL AND event_ts IS NOT NULL
),
bought AS (
    SELECT user_key, product_key, event_ts AS purchased_at,
           lag(event_ts) OVER (PARTITION BY user_key, product_key ORDER BY event_ts) AS previous
    FROM (SELECT DISTINCT user_key, product_key, event_ts FROM events WHERE event_type = 'purchase')
)
SELECT b.user_key, b.product_key, purchased_at, min(e.event_ts) AS started_at,
       count(*) FILTER (WHERE e.event_type = 'page_view') AS views,
       count(*) FILTER (WHERE e.event_type = 'add_to_cart') AS carts,
       (epoch_ms(max(purchased_at)) - epoch_ms(min(e.event_ts))) / 1000 AS seconds
FROM bought b LEFT JOIN events e
  ON e.user_key = b.user_key AND e.product_key = b.product_key AND e.event_type IN ('page_view', 'add_to_cart')
 AND e.event_ts <= purchased_at AND (previous IS NULL OR e.event_ts > previous)
GROUP BY ALL
