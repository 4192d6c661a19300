SELECT table_name, column_name, rule, violations, violations = 0 AS passed FROM (
    SELECT table_name, column_name, 'not_null' AS rule, violations FROM (
        SELECT 'order_headers' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS violations FROM order_headers
        UNION ALL SELECT 'order_headers', 'order_date', count(*) FILTER (WHERE order_date IS NULL OR order_date = '' OR lower(order_date) = 'nan') FROM order_headers
        UNION ALL SELECT 'order_headers', 'partner_id', count(*) FILTER (WHERE partner_id IS NULL) FROM order_headers
        UNION ALL SELECT 'order_headers', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM order_headers
        UNION ALL SELECT 'order_headers', 'branch_id', count(*) FILTER (WHERE branch_id IS NULL) FROM order_headers
        UNION ALL SELECT 'order_headers', 'amount_paid', count(*) FILTER (WHERE amount_paid IS NULL) FROM order_headers
        UNION ALL SELECT 'order_items', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM order_items
        UNION ALL SELECT 'order_items', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM order_items
        UNION ALL SELECT 'order_items', 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM order_items
        UNION ALL SELECT 'order_items', 'unit_price', count(*) FILTER (WHERE unit_price IS NULL) FROM order_items
        UNION ALL SELECT 'products', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM products
        UNION ALL SELECT 'products', 'product_name', count(*) FILTER (WHERE product_name IS NULL OR product_name = '' OR lower(product_name) = 'nan') FROM products
        UNION ALL SELECT 'products', 'subcategory_id', count(*) FILTER (WHERE subcategory_id IS NULL) FROM products
        UNION ALL SELECT 'subcategories', 'subcategory_id', count(*) FILTER (WHERE subcategory_id IS NULL) FROM subcategories
        UNION ALL SELECT 'subcategories', 'subcategory_name', count(*) FILTER (WHERE subcategory_name IS NULL OR subcategory_name = '' OR lower(subcategory_name) = 'nan') FROM subcategories
        UNION ALL SELECT 'subcategories', 'category_id', count(*) FILTER (WHERE category_id IS NULL) FROM subcategories
        UNION ALL SELECT 'categories', 'category_id', count(*) FILTER (WHERE category_id IS NULL) FROM categories
        UNION ALL SELECT 'categories', 'partner_rate', count(*) FILTER (WHERE partner_rate IS NULL) FROM categories
        UNION ALL SELECT 'partners', 'partner_id', count(*) FILTER (WHERE partner_id IS NULL) FROM partners
        UNION ALL SELECT 'partners', 'partner_name', count(*) FILTER (WHERE partner_name IS NULL OR partner_name = '' OR lower(partner_name) = 'nan') FROM partners
        UNION ALL SELECT 'customers', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM customers
        UNION ALL SELECT 'customers', 'customer_name', count(*) FILTER (WHERE customer_name IS NULL OR customer_name = '' OR lower(customer_name) = 'nan') FROM customers
        UNION ALL SELECT 'branches', 'branch_id', count(*) FILTER (WHERE branch_id IS NULL) FROM branches
        UNION ALL SELECT 'branches', 'branch_name', count(*) FILTER (WHERE branch_name IS NULL OR branch_name = '' OR lower(branch_name) = 'nan') FROM branches
        UNION ALL SELECT 'branches', 'city_id', count(*) FILTER (WHERE city_id IS NULL) FROM branches
        UNION ALL SELECT 'cities', 'city_id', count(*) FILTER (WHERE city_id IS NULL) FROM cities
        UNION ALL SELECT 'cities', 'state_id', count(*) FILTER (WHERE state_id IS NULL) FROM cities
    )
    UNION ALL
    SELECT table_name, column_name, 'unique', count(*) FILTER (WHERE n > 1) FROM (
        SELECT 'products' AS table_name, 'product_id' AS column_name, count(*) AS n FROM products GROUP BY product_id
        UNION ALL SELECT 'subcategories', 'subcategory_id', count(*) FROM subcategories GROUP BY subcategory_id
        UNION ALL SELECT 'categories', 'category_id', count(*) FROM categories GROUP BY category_id
        UNION ALL SELECT 'partners', 'partner_id', count(*) FROM partners GROUP BY partner_id
        UNION ALL SELECT 'customers', 'customer_id', count(*) FROM customers GROUP BY customer_id
        UNION ALL SELECT 'branches', 'branch_id', count(*) FROM branches GROUP BY branch_id
        UNION ALL SELECT 'partners', 'partner_name', count(*) FROM partners GROUP BY partner_name
        UNION ALL SELECT 'branches', 'branch_name', count(*) FROM branches GROUP BY branch_name
    ) GROUP BY table_name, column_name
)
