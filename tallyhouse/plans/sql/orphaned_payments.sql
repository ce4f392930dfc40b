SELECT event_id, order_id, event_time, amount, status, vendor FROM orphan_fact
