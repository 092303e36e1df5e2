-- Buyers scored from 1 to 5 by recency, frequency and spend.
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
buyers AS (
    SELECT user_key, max(event_ts) AS last_purchase, count(*) AS purchases,
           round(coalesce(sum(amount) FILTER (WHERE NOT isnan(amount)), 0.0), 2) AS spend
    FROM fact WHERE event_type = 'purchase' AND user_key IS NOT NULL GROUP BY user_key
)
SELECT user_key, last_purchase, purchases, spend,
       1 + 5 * (rank() OVER (ORDER BY last_purchase NULLS FIRST) - 1) // count(*) OVER () AS recency,
       1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS frequency,
       1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS monetary
FROM buyers
