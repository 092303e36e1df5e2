-- Classification of users for the 2026-03-05 02:00 UTC feed run against the open versions.
WITH snap AS (
    SELECT DISTINCT user_key, segment FROM user_segments
    WHERE run_ts = TIMESTAMPTZ '2026-03-05 02:00:00+00'
),
open_rows AS (
    SELECT user_key, segment FROM segment_history WHERE valid_to IS NULL
    QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY valid_from DESC, scd_id DESC) = 1
)
SELECT coalesce(o.user_key, s.user_key) AS user_key,
       CASE WHEN o.user_key IS NULL THEN 'new'
            WHEN s.user_key IS NULL THEN 'missing'
            WHEN o.segment IS DISTINCT FROM s.segment THEN 'changed'
            ELSE 'unchanged' END AS change,
       o.segment AS old_segment,
       s.segment AS new_segment
FROM open_rows o FULL OUTER JOIN snap s ON o.user_key = s.user_key
