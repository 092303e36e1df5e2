-- Visits of each user: more than 30 minutes without an event start a new one.
WITH fact AS (
    SELECT DISTINCT * FROM landed_events WHERE user_key IS NOT NULL AND event_ts IS NOT NULL
),
marked AS (
    SELECT *, CASE WHEN event_ts - lag(event_ts) OVER (PARTITION BY user_key ORDER BY event_ts) <= 1800000
                   THEN 0 ELSE 1 END AS starts
    FROM fact
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY user_key ORDER BY event_ts) AS session
    FROM marked
)
SELECT user_key, make_timestamp(min(event_ts) * 1000) AS session_start,
       make_timestamp(max(event_ts) * 1000) AS session_end,
       count(*) AS events, count(DISTINCT product_key) AS products,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(sum(amount) FILTER (WHERE event_type = 'purchase' AND NOT isnan(amount)), 0.0) AS spend
FROM numbered
GROUP BY user_key, session
