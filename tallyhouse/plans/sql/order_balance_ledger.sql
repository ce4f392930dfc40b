SELECT order_id, row_number() OVER entries AS entry_no, kind, event_id, event_time, delta,
    round(sum(delta) OVER entries, 2) AS balance,
    balance < 0 AS overdrawn
FROM (SELECT *, CASE kind WHEN 'refund' THEN -amount ELSE amount END AS delta FROM all_facts)
WHERE (successful OR kind = 'refund') AND known AND event_time IS NOT NULL AND amount IS NOT NULL
WINDOW entries AS (PARTITION BY order_id ORDER BY event_time, kind = 'refund', event_id)
