SELECT date_id, year(date_id) AS year, month(date_id) AS month, day(date_id) AS day,
    (SELECT count(*) FROM order_fact f WHERE f.day = date_id) AS orders,
    (SELECT count(*) FROM payment_fact f WHERE f.day = date_id) AS payments,
    (SELECT count(*) FROM refund_fact f WHERE f.day = date_id) AS refunds,
    (SELECT count(*) FROM orphan_fact f WHERE f.day = date_id) AS orphaned_payments
FROM (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS date_id)
