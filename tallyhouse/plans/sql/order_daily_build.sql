SELECT day AS order_date, vendor, count(DISTINCT order_id) AS total_orders, sum(amount) AS gross_revenue
FROM order_fact
GROUP BY ALL
