SELECT order_id, partner_id, customer_id, branch_id, amount_paid, order_day, product_id, quantity, unit_price
FROM attributed_aw
