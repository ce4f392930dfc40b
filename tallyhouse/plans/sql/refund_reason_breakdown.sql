SELECT *,
    refunds / sum(refunds) OVER (PARTITION BY month, vendor) AS share,
    (rank() OVER (PARTITION BY month, vendor ORDER BY refunds DESC))::INT AS reason_rank
FROM (
    SELECT date_trunc('month', day)::DATE AS month, vendor,
        coalesce(nullif(lower(trim(reason, e' \t\r\n')), ''), 'unknown') AS reason,
        count(*) AS refunds,
        count(DISTINCT order_id) FILTER (known) AS orders,
        round(coalesce(sum(amount), 0), 2) AS refunded
    FROM refund_fact
    GROUP BY ALL
)
