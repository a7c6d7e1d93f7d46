SELECT
    sales_order_id, design_id, counterparty_id, currency_id, agreed_delivery_location_id, staff_id
FROM sales_order
