SELECT * FROM sales_order ORDER BY ALL NULLS LAST LIMIT 5
