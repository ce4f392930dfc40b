SELECT event_id, vendor, event_type, payload,
    (row_number() OVER (stratum ORDER BY sha256(event_id)))::INT AS position,
    count(*) OVER stratum / least(count(*) OVER stratum, 25) AS weight
FROM events_raw
WINDOW stratum AS (PARTITION BY vendor, event_type)
QUALIFY position <= 25
