-- Every stored raw row as it is.
SELECT event_id, user_key, product_key, event_type, quantity, amount, event_ts FROM landed_events
