SELECT order_id, partner_id, customer_id, branch_id, order_day, amount_paid, product_id, quantity,
       unit_price, line_total
FROM attributed
