SELECT row_number() OVER (ORDER BY order_date DESC NULLS LAST, vendor NULLS LAST) AS position, *
FROM (
    SELECT occurred_at::DATE AS order_date, vendor, count(order_id) AS total_orders, sum(amount) AS gross_revenue
    FROM current_orders
    GROUP BY ALL
)
