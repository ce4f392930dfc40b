WITH paid AS (SELECT * FROM payment_fact WHERE successful),
real_orders AS (SELECT * FROM order_fact WHERE known)
SELECT p.event_id,
    count(o.order_id) AS candidates,
    first(o.order_id ORDER BY o.event_time DESC, o.order_id) AS suggested_order_id,
    min(epoch_us(p.event_time) - epoch_us(o.event_time)) // 1000000 AS gap_seconds
FROM (SELECT * FROM paid ANTI JOIN real_orders USING (order_id)) p
LEFT JOIN (SELECT * FROM real_orders ANTI JOIN paid USING (order_id)) o
    ON o.vendor = p.vendor
    AND o.amount = p.amount
    AND o.event_time BETWEEN p.event_time - INTERVAL 24 HOURS AND p.event_time
WHERE p.event_time IS NOT NULL AND p.amount > 0
GROUP BY ALL
