-- Events and units per date and event type, with the date's day type.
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
SELECT date_key, event_type, count(*) AS events, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       CASE WHEN dayofweek(date_key) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type
FROM fact GROUP BY date_key, event_type
