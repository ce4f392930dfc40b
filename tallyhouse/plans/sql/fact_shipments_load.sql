SELECT event_id, order_id, occurred_at AS event_time, carrier, stage AS status FROM sound_events WHERE is_shipment
