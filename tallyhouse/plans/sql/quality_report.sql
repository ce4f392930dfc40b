SELECT 1 AS position, 'Total Clean Orders' AS metric, count(*) AS value FROM order_fact
UNION ALL SELECT 2, 'Total Payments Recorded', count(*) FROM payment_fact
UNION ALL SELECT 3, 'Total Refunds Processed', count(*) FROM refund_fact
UNION ALL SELECT 4, 'Orphaned Payments (No matching order)', count(*) FROM orphan_fact
