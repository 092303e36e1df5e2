-- Current user dimension derived from each observed key.
SELECT user_key,
       'USER-' || CAST(user_key AS VARCHAR) AS user_id,
       'User ' || CAST(user_key AS VARCHAR) AS user_name,
       CASE WHEN user_key % 3 = 0 THEN 'Premium' WHEN user_key % 2 = 0 THEN 'Active' ELSE 'New' END AS segment
FROM (SELECT DISTINCT user_key FROM landed_events)
