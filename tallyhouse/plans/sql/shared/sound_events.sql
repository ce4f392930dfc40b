-- The sound raw events with their time and payload fields, and the current event of each order.
-- DuckDB also accepts trailing commas, NaN and Infinity, so those are looked for outside strings.
objects AS MATERIALIZED (
    SELECT * FROM events_raw
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
        AND NOT regexp_matches(regexp_replace(payload, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
),
members AS (
    SELECT event_id, member.key,
        if(member.key = 'order' AND member.type = 'OBJECT', json_extract(member.value, 'id'), member.value) AS sent
    FROM objects, json_each(payload) AS member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY event_id, member.key)
),
field_keys(field, keys) AS (
    VALUES ('order_id', ['order_id', 'orderRef', 'order']),
        ('amount', ['totalAmount', 'amountPaid', 'amount', 'refundAmount', 'amt', 'total']),
        ('full_amount', ['totalAmount', 'amountPaid', 'amount', 'refundAmount', 'amt', 'total', 'amount_paid']),
        ('status', ['payment_status', 'status', 'state']),
        ('full_status', ['payment_status', 'status', 'state', 'payment_state']),
        ('reason', ['reason', 'refund_reason']),
        ('stage', ['shipment_status', 'status', 'state']),
        ('carrier', ['carrier']),
        ('transaction_ref', ['txRef', 'transaction_id', 'txn', 'txnId'])
),
chosen AS (
    SELECT event_id, field,
        CASE WHEN json_type(sent) = 'VARCHAR' OR regexp_full_match(sent::VARCHAR, '-?\d+')
            THEN sent ->> '$' END AS text,
        CASE WHEN regexp_full_match(sent::VARCHAR, '-?\d[-+.\deE]*|"-?\d+(\.\d+)?"')
            THEN (sent ->> '$')::DOUBLE END AS number
    FROM members JOIN (SELECT field, keys, unnest(keys) AS key FROM field_keys) USING (key)
    WHERE field = 'order_id' OR sent::VARCHAR NOT IN ('null', 'false', '0', '-0', '0.0', '-0.0', '""', '[]', '{}')
    QUALIFY row_number() OVER (PARTITION BY event_id, field ORDER BY list_position(keys, key)) = 1
),
payload_fields AS (
    SELECT event_id, map(list(field), list(text)) AS texts, map(list(field), list(number)) AS numbers
    FROM chosen GROUP BY event_id
),
read_events AS (
    SELECT objects.*, lower(event_type) AS lower_type,
        map_concat(
            MAP {'order_id': 'UNKNOWN', 'status': 'UNKNOWN', 'reason': 'UNKNOWN', 'stage': 'UNKNOWN'}, texts
        ) AS text_of,
        map_concat(MAP {'amount': 0::DOUBLE, 'full_amount': 0::DOUBLE}, numbers) AS number_of,
        regexp_extract(
            regexp_replace(event_time, '^(\d{4})/(\d\d)/(\d\d \d\d:\d\d:\d\d)$', '\1-\2-\3'),
            '^(\d{4}-\d\d-\d\d)(?:([T ](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?)(?:Z|([+-]\d\d:\d\d))?)?$',
            ['day', 'clock', 'zone']
        ) AS written,
        CASE WHEN regexp_full_match(event_time, '\d{9,10}') THEN make_timestamp(event_time::BIGINT * 1000000)
            WHEN written['day'] > '0001' THEN try_cast(written['day'] || written['clock'] AS TIMESTAMP)
                - coalesce(try_cast(ltrim(written['zone'], '+') || ':00' AS INTERVAL), INTERVAL 0 SECONDS)
        END AS occurred_at
    FROM objects LEFT JOIN payload_fields USING (event_id)
),
sound_events AS (
    SELECT event_id, event_time, occurred_at, vendor,
        lower_type LIKE '%order%' AS is_order,
        lower_type LIKE '%payment%' AS is_payment,
        lower_type LIKE '%refund%' AS is_refund,
        lower_type LIKE '%shipment%' AS is_shipment,
        lower_type IN ('order_created', 'historical_order') AS is_creation,
        is_payment AND lower(text_of['full_status']) = 'success' AS is_paid,
        is_shipment AND upper(text_of['stage']) = 'DELIVERED' AS is_delivery,
        text_of['order_id'] AS order_id,
        order_id NOT IN ('', 'UNKNOWN') AS known,
        number_of['amount'] AS amount,
        number_of['full_amount'] AS full_amount,
        text_of['status'] AS status,
        text_of['reason'] AS reason,
        text_of['stage'] AS stage,
        text_of['carrier'] AS carrier,
        text_of['transaction_ref'] AS transaction_ref
    FROM read_events
    WHERE event_time IS NULL OR occurred_at IS NOT NULL
),
current_orders AS (
    SELECT * FROM sound_events
    WHERE is_order
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC NULLS FIRST, event_id DESC) = 1
)
