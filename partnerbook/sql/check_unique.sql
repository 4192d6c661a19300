SELECT table_name, column_name, count(*) FILTER (WHERE n > 1) AS repeated_values,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE n > 1) = 0 AS passed
FROM (
    SELECT 'order_headers' AS table_name, 'order_id' AS column_name, count(*) AS n FROM order_headers GROUP BY order_id
    UNION ALL SELECT 'order_items', 'order_id', count(*) FROM order_items GROUP BY order_id
    UNION ALL SELECT 'products', 'product_id', count(*) FROM products GROUP BY product_id
    UNION ALL SELECT 'subcategories', 'subcategory_id', count(*) FROM subcategories GROUP BY subcategory_id
    UNION ALL SELECT 'categories', 'category_id', count(*) FROM categories GROUP BY category_id
    UNION ALL SELECT 'partners', 'partner_id', count(*) FROM partners GROUP BY partner_id
    UNION ALL SELECT 'customers', 'customer_id', count(*) FROM customers GROUP BY customer_id
    UNION ALL SELECT 'branches', 'branch_id', count(*) FROM branches GROUP BY branch_id
    UNION ALL SELECT 'cities', 'city_id', count(*) FROM cities GROUP BY city_id
    UNION ALL SELECT 'states', 'state_id', count(*) FROM states GROUP BY state_id
    UNION ALL SELECT 'partners', 'partner_name', count(*) FROM partners GROUP BY partner_name
    UNION ALL SELECT 'branches', 'branch_name', count(*) FROM branches GROUP BY branch_name
)
GROUP BY table_name, column_name
