SELECT order_id, product_id, quantity, unit_price, line_total, order_day, received_at FROM cur_i
