SELECT vendor, isodow(event_time)::INT AS weekday, hour(event_time)::INT AS hour,
    count(*) AS attempts,
    count(*) FILTER (successful) AS successes,
    count(*) FILTER (successful) / count(*) AS success_rate,
    count(*) / sum(count(*)) OVER (PARTITION BY vendor) AS share_of_week
FROM payment_fact
WHERE event_time IS NOT NULL
GROUP BY 1, 2, 3
