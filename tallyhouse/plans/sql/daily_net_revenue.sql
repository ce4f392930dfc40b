SELECT day, vendor, payments, refunds,
    round(taken, 2) AS paid,
    round(returned, 2) AS refunded,
    round(taken - returned, 2) AS net,
    CASE WHEN paid > 0 THEN refunded / paid END AS refund_ratio
FROM (
    SELECT day, vendor,
        count(*) FILTER (successful) AS payments,
        count(*) FILTER (kind = 'refund') AS refunds,
        coalesce(sum(amount) FILTER (successful), 0) AS taken,
        coalesce(sum(amount) FILTER (kind = 'refund'), 0) AS returned
    FROM all_facts
    WHERE successful OR kind = 'refund'
    GROUP BY ALL
)
