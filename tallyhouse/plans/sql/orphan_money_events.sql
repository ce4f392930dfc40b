WITH real_orders AS (SELECT order_id FROM order_fact WHERE known),
orphans AS (
    SELECT *, (
        SELECT min(o.order_id) FROM real_orders o
        WHERE m.known AND upper(trim(o.order_id, e' \t\r\n')) = upper(trim(m.order_id, e' \t\r\n'))
    ) AS suggested_order_id
    FROM all_facts m ANTI JOIN real_orders USING (order_id)
    WHERE kind != 'order'
)
SELECT kind, event_id, order_id, amount,
    CASE WHEN order_id IS NULL THEN 'null_id'
         WHEN NOT known THEN 'placeholder'
         WHEN suggested_order_id IS NOT NULL THEN 'near_match'
         ELSE 'no_order' END AS cause,
    suggested_order_id
FROM orphans
