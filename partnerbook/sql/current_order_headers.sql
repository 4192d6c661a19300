SELECT order_id, partner_id, customer_id, branch_id, amount_paid, order_day, received_at FROM cur_h
