SELECT r.event_id AS refund_id, r.order_id, p.event_id AS payment_id,
    (epoch_us(r.event_time) - epoch_us(p.event_time)) // 1000000 AS seconds_after,
    r.amount > p.amount AS exceeds_payment
FROM refund_fact r
ASOF LEFT JOIN (
    SELECT * FROM payment_fact
    WHERE successful AND known AND event_time IS NOT NULL
    QUALIFY event_id = max(event_id) OVER (PARTITION BY order_id, event_time)
) p ON p.order_id = r.order_id AND r.event_time >= p.event_time
