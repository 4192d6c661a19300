SELECT order_id, partner_id, min(customer_id) AS customer_id, min(order_day) AS order_day,
       min(amount_paid) AS amount_paid,
       list(struct_pack(product_id := product_id, quantity := quantity, unit_price := unit_price)
            ORDER BY product_id, quantity, unit_price) AS items,
       count(*) AS item_count,
       CAST(sum(line_total) AS DECIMAL(18,2)) AS basket_value,
       coalesce(CAST(sum(line_total) AS DECIMAL(18,2)) = min(amount_paid), false) AS value_matches
FROM attributed GROUP BY order_id, partner_id
