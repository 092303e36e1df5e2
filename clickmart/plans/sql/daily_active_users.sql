-- Distinct users and distinct buyers per date.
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
SELECT date_key, count(DISTINCT user_key) AS active_users,
       count(DISTINCT user_key) FILTER (WHERE event_type = 'purchase') AS buyers
FROM fact WHERE date_key IS NOT NULL GROUP BY date_key
