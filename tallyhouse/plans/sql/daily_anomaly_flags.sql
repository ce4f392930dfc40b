WITH counted AS (
    SELECT kind || 's' AS metric, day FROM all_facts
    UNION ALL SELECT 'orphaned_payments', day FROM orphan_fact
),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM all_facts),
grid AS (SELECT day, unnest(['orders', 'payments', 'refunds', 'orphaned_payments']) AS metric FROM days),
series AS (
    SELECT metric, day, count(counted.day) AS value FROM grid LEFT JOIN counted USING (metric, day) GROUP BY ALL
),
compared AS (
    SELECT s.metric, s.day, s.value,
        CASE WHEN count(past.value) = 8 THEN median(past.value::DOUBLE) END AS baseline,
        CASE WHEN count(past.value) = 8 THEN mad(past.value::DOUBLE) END AS spread
    FROM series s
    LEFT JOIN series past ON past.metric = s.metric AND s.day - past.day IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY s.metric, s.day, s.value
)
SELECT *, coalesce(abs(value - baseline) > greatest(5 * spread, baseline / 2, 5), false) AS is_anomaly FROM compared
