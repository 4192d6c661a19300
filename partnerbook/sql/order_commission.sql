SELECT order_key, order_id, partner_id, category_id, order_day, order_value, partner_rate, commission
FROM commission
