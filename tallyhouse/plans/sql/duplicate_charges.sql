WITH gaps AS (
    SELECT *,
        epoch_us(event_time) - lag(epoch_us(event_time))
            OVER (PARTITION BY order_id, amount ORDER BY event_time, event_id) AS gap,
        coalesce(gap <= 600000000, false) AS is_repeat
    FROM payment_fact
    WHERE successful AND known AND event_time IS NOT NULL AND amount > 0
)
SELECT event_id, order_id, amount,
    last_value(CASE WHEN NOT is_repeat THEN event_id END IGNORE NULLS)
        OVER (PARTITION BY order_id, amount ORDER BY event_time, event_id) AS original_id,
    gap // 1000000 AS gap_seconds
FROM gaps
QUALIFY is_repeat
