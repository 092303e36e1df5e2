-- Users per date on which they were first seen.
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
SELECT date_key, count(*) AS new_users
FROM (SELECT user_key, min(date_key) AS date_key FROM fact
      WHERE user_key IS NOT NULL AND date_key IS NOT NULL GROUP BY user_key)
GROUP BY date_key
