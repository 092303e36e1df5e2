-- Date dimension over observed UTC event dates, Sunday = 0.
WITH stg AS (
    SELECT event_id, user_key, product_key, event_type, quantity, amount,
           make_timestamp(event_ts * 1000) AS event_timestamp,
           CAST(make_timestamp(event_ts * 1000) AS DATE) AS event_date
    FROM landed_events
)
SELECT event_date,
       CAST(year(event_date) AS INTEGER) AS year,
       CAST(month(event_date) AS INTEGER) AS month,
       CAST(day(event_date) AS INTEGER) AS day,
       CAST(dayofweek(event_date) AS INTEGER) AS day_of_week,
       CASE WHEN dayofweek(event_date) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type
FROM (SELECT DISTINCT event_date FROM stg)
