-- Top ten products by purchase revenue per date, ties to the lower key.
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
revenue AS (
    SELECT date_key, product_key, sum(amount) FILTER (WHERE NOT isnan(amount)) AS revenue
    FROM fact WHERE event_type = 'purchase' AND date_key IS NOT NULL AND product_key IS NOT NULL
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY date_key ORDER BY revenue DESC NULLS LAST, product_key)
                   AS INTEGER) AS rank
    FROM revenue
)
SELECT date_key, rank, product_key, revenue FROM ranked WHERE rank <= 10
