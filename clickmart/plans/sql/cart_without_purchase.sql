-- Carts with no purchase of the same product by the same user that day.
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
SELECT user_key, product_key, date_key,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS carts,
       CAST(coalesce(sum(quantity) FILTER (WHERE event_type = 'add_to_cart'), 0) AS BIGINT) AS units
FROM fact
WHERE user_key IS NOT NULL AND product_key IS NOT NULL AND date_key IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) FILTER (WHERE event_type = 'add_to_cart') > 0
   AND count(*) FILTER (WHERE event_type = 'purchase') = 0
