SELECT sales_order_id, created_at, created_at::DATE AS created_date FROM sales_order
