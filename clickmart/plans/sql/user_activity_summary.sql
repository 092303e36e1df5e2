-- First and last event, counts and spend per user.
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
SELECT user_key, min(event_ts) AS first_event, max(event_ts) AS last_event, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(sum(amount) FILTER (WHERE event_type = 'purchase' AND NOT isnan(amount)), 0.0) AS spend
FROM fact WHERE user_key IS NOT NULL GROUP BY user_key
