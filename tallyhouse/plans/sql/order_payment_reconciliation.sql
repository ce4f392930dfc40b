SELECT order_id, o.amount AS order_amount,
    coalesce(p.n, 0) AS payments, round(coalesce(p.money, 0), 2) AS paid,
    coalesce(r.n, 0) AS refunds, round(coalesce(r.money, 0), 2) AS refunded,
    CASE WHEN o.kind IS NULL THEN 'no_order'
         WHEN refunds > 0 AND refunded > paid THEN 'over_refunded'
         WHEN NOT coalesce(order_amount > 0, false) THEN 'unpriced'
         WHEN payments = 0 THEN 'unpaid'
         WHEN paid < order_amount - 0.005 THEN 'underpaid'
         WHEN paid > order_amount + 0.005 THEN 'overpaid'
         ELSE 'settled' END AS state
FROM (SELECT DISTINCT order_id FROM all_facts WHERE known)
LEFT JOIN order_fact o USING (order_id)
LEFT JOIN (
    SELECT order_id, count(*) AS n, sum(amount) AS money FROM payment_fact WHERE successful GROUP BY ALL
) p USING (order_id)
LEFT JOIN (SELECT order_id, count(*) AS n, sum(amount) AS money FROM refund_fact GROUP BY ALL) r USING (order_id)
