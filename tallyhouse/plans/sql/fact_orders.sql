SELECT order_id, occurred_at AS event_time, amount, vendor FROM current_orders
