WITH parcels AS (
    SELECT carrier, (epoch_us(min(occurred_at) FILTER (is_delivery)) - epoch_us(min(occurred_at))) / 3600e6 AS hours
    FROM sound_events
    WHERE is_shipment AND known AND occurred_at IS NOT NULL
    GROUP BY carrier, order_id
)
SELECT carrier, count(*) AS parcels, count(hours) AS delivered, count(hours) / count(*) AS delivered_share,
    quantile_disc(hours, 0.5) AS p50_hours,
    quantile_disc(hours, 0.9) AS p90_hours
FROM parcels
GROUP BY carrier
