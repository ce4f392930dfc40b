SELECT 'fact_orders' AS fact, NULL::VARCHAR AS event_id, order_id, occurred_at AS event_time, amount,
    NULL::VARCHAR AS status, NULL::VARCHAR AS reason, vendor
FROM current_orders
UNION ALL
SELECT 'fact_payments', event_id, order_id, occurred_at, amount, status, NULL, vendor FROM sound_events WHERE is_payment
UNION ALL
SELECT 'fact_refunds', event_id, order_id, occurred_at, amount, NULL, reason, vendor FROM sound_events WHERE is_refund
