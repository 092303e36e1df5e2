-- Raw rows without an event id.
SELECT event_id, user_key, product_key, event_type, quantity, amount, event_ts
FROM landed_events WHERE event_id IS NULL
