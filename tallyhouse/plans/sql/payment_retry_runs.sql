WITH pauses AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY order_id ORDER BY event_time, event_id) AS pause
    FROM payment_fact
    WHERE known AND event_time IS NOT NULL
),
runs AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > INTERVAL 30 MINUTES)
        OVER (PARTITION BY order_id ORDER BY event_time, event_id) AS run_no
    FROM pauses
),
tries AS (SELECT *, row_number() OVER (PARTITION BY order_id, run_no ORDER BY event_time, event_id) AS n FROM runs)
SELECT order_id, run_no,
    min(event_time) AS started_at,
    max(event_time) AS ended_at,
    count(*) AS attempts,
    min(n) FILTER (successful) AS first_success
FROM tries
GROUP BY ALL
