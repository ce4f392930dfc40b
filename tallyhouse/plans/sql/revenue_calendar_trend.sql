WITH taken AS (SELECT * FROM order_fact WHERE vendor IS NOT NULL AND year(day) BETWEEN 2023 AND 2026),
grid AS (
    SELECT vendor, unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM taken))::DATE AS day
    FROM (SELECT DISTINCT vendor FROM taken)
),
series AS (
    SELECT vendor, day, count(kind) AS orders, coalesce(sum(amount), 0) AS money
    FROM grid LEFT JOIN taken USING (vendor, day)
    GROUP BY ALL
)
SELECT vendor, day, s.orders,
    round(s.money, 2) AS revenue,
    round(sum(s.money) OVER (PARTITION BY vendor ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING), 2) AS revenue_7d,
    round(sum(s.money) OVER (PARTITION BY vendor, year(day), month(day) ORDER BY day), 2) AS revenue_mtd,
    round(earlier.money, 2) AS revenue_year_ago
FROM series s LEFT JOIN (SELECT vendor, day + 364 AS day, money FROM series) earlier USING (vendor, day)
