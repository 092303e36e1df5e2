-- Raw event types outside the accepted three, with row counts.
SELECT event_type, count(*) AS rows
FROM landed_events
WHERE event_type IS NOT NULL AND event_type NOT IN ('page_view', 'add_to_cart', 'purchase')
GROUP BY event_type
