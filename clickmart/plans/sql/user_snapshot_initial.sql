-- First history run at 2026-03-30 00:00 UTC: one open version per raw user key.
SELECT user_key,
       'USER-' || CAST(user_key AS VARCHAR) AS user_id,
       'User ' || CAST(user_key AS VARCHAR) AS user_name,
       CASE WHEN user_key % 3 = 0 THEN 'Premium' WHEN user_key % 2 = 0 THEN 'Active' ELSE 'New' END AS segment,
       md5(coalesce(CAST(user_key AS VARCHAR), '') || '|' || '2026-03-30 00:00:00') AS scd_id,
       TIMESTAMP '2026-03-30 00:00:00' AS updated_at,
       TIMESTAMP '2026-03-30 00:00:00' AS valid_from,
       CAST(NULL AS TIMESTAMP) AS valid_to
FROM (SELECT DISTINCT user_key FROM landed_events)
