SELECT * FROM sales_order
