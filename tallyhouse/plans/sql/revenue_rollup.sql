SELECT period, grouping(vendor) = 1 AS all_vendors, vendor,
    count(*) AS orders,
    sum(amount) AS gross_revenue,
    avg(amount) FILTER (amount > 0) AS average_order
FROM (
    SELECT vendor, amount, unnest(
        CASE WHEN day IS NULL THEN ['undated', 'all'] ELSE [strftime(day, '%Y-%m'), strftime(day, '%Y'), 'all'] END
    ) AS period
    FROM order_fact
)
GROUP BY period, ROLLUP (vendor)
