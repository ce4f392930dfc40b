SELECT event_id, order_id, occurred_at AS event_time, amount, status, vendor FROM sound_events WHERE is_payment
