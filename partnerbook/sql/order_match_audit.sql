SELECT order_id, partner_id, customer_id, branch_id, amount_paid, product_id, quantity, unit_price,
       order_day
FROM pairs
WHERE order_id = (SELECT min(order_id) FROM hcount WHERE header_count > 1)
