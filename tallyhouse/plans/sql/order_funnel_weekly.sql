WITH orders AS (
    SELECT min({'at': occurred_at, 'id': event_id, 'vendor': vendor}) FILTER (is_creation) AS creation,
        bool_or(is_paid) AS was_paid,
        bool_or(is_shipment) AS was_shipped,
        bool_or(is_delivery) AS was_delivered,
        bool_or(is_refund) AS was_refunded
    FROM sound_events
    WHERE known AND occurred_at IS NOT NULL
    GROUP BY order_id
)
SELECT date_trunc('week', creation['at'])::DATE AS week_start, creation['vendor'] AS vendor,
    count(*) AS placed,
    count(*) FILTER (was_paid) AS paid,
    count(*) FILTER (was_shipped) AS shipped,
    count(*) FILTER (was_delivered) AS delivered,
    count(*) FILTER (was_refunded) AS refunded,
    count(*) FILTER (was_paid) / count(*) AS paid_share
FROM orders
WHERE creation IS NOT NULL
GROUP BY 1, 2
