SELECT order_key, order_id, partner_id, customer_id, branch_id, city_id, state_id, product_id,
       category_id, subcategory_id, order_day, items, order_value
FROM normalized
