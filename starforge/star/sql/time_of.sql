SELECT sales_order_id, created_at, strftime(created_at, '%H:%M:%S.%f') AS created_time
FROM sales_order
