-- The stored facts with UTC times, a day, finite amounts, and a flag for ids that name a real order.
all_facts AS (
    SELECT * REPLACE (
            make_timestamp(epoch_us(event_time)) AS event_time,
            CASE WHEN isfinite(amount) THEN amount END AS amount
        ),
        make_timestamp(epoch_us(event_time))::DATE AS day,
        coalesce(order_id NOT IN ('', 'UNKNOWN'), false) AS known,
        coalesce(lower(status) = 'success', false) AS successful
    FROM (
        SELECT 'order' AS kind, * FROM wh_orders
        UNION ALL BY NAME SELECT 'payment' AS kind, * FROM wh_payments
        UNION ALL BY NAME SELECT 'refund' AS kind, * FROM wh_refunds
    )
),
order_fact AS (SELECT * FROM all_facts WHERE kind = 'order'),
payment_fact AS (SELECT * FROM all_facts WHERE kind = 'payment'),
refund_fact AS (SELECT * FROM all_facts WHERE kind = 'refund'),
orphan_fact AS (SELECT * FROM payment_fact ANTI JOIN order_fact USING (order_id))
