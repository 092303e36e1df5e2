-- Share of each accepted event type within weekdays and within weekends.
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
counts AS (
    SELECT CASE WHEN dayofweek(date_key) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
           event_type, count(*) AS events
    FROM fact WHERE date_key IS NOT NULL AND event_type IN ('page_view', 'add_to_cart', 'purchase')
    GROUP BY 1, 2
)
SELECT day_type, event_type, events, events / sum(events) OVER (PARTITION BY day_type) AS share FROM counts
