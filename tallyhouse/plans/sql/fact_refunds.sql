SELECT event_id, order_id, occurred_at AS event_time, amount, reason, vendor FROM sound_events WHERE is_refund
