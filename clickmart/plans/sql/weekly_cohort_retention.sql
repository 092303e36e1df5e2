-- Share of the users first seen in a week who are active in each later week.
WITH active AS (
    SELECT DISTINCT user_key, CAST(date_trunc('week', make_timestamp(event_ts * 1000)) AS DATE) AS week
    FROM landed_events
    WHERE user_key IS NOT NULL AND event_ts IS NOT NULL
),
cohorts AS (
    SELECT user_key, min(week) AS cohort_week FROM active GROUP BY user_key
),
sizes AS (
    SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week
)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS active_users,
       any_value(cohort_users) AS cohort_users, count(*) / any_value(cohort_users) AS retention
FROM active JOIN cohorts USING (user_key) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week
