SELECT vendor, transaction_ref, count(*) AS payments,
    count(DISTINCT order_id) FILTER (known) AS orders,
    coalesce(sum(full_amount), 0) AS amount,
    min(occurred_at) AS first_paid_at,
    max(occurred_at) AS last_paid_at
FROM sound_events
WHERE is_paid AND transaction_ref IS NOT NULL
GROUP BY vendor, transaction_ref
HAVING count(*) > 1
