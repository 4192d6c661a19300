SELECT child_table, child_column, parent_table, CAST(coalesce(sum(n), 0) AS BIGINT) AS orphan_rows,
       count(v) AS orphan_values
FROM (
    SELECT 'order_headers' AS child_table, 'partner_id' AS child_column, 'partners' AS parent_table, v, n
    FROM (SELECT partner_id AS v, count(*) AS n FROM order_headers WHERE partner_id IS NOT NULL
          AND partner_id NOT IN (SELECT partner_id FROM partners) GROUP BY 1) RIGHT JOIN (SELECT 1) ON true
    UNION ALL
    SELECT 'order_headers', 'customer_id', 'customers', v, n
    FROM (SELECT customer_id AS v, count(*) AS n FROM order_headers WHERE customer_id IS NOT NULL
          AND customer_id NOT IN (SELECT customer_id FROM customers) GROUP BY 1) RIGHT JOIN (SELECT 1) ON true
    UNION ALL
    SELECT 'order_headers', 'branch_id', 'branches', v, n
    FROM (SELECT branch_id AS v, count(*) AS n FROM order_headers WHERE branch_id IS NOT NULL
          AND branch_id NOT IN (SELECT branch_id FROM branches) GROUP BY 1) RIGHT JOIN (SELECT 1) ON true
    UNION ALL
    SELECT 'order_items', 'order_id', 'order_headers', v, n
    FROM (SELECT order_id AS v, count(*) AS n FROM order_items WHERE order_id IS NOT NULL
          AND order_id NOT IN (SELECT order_id FROM order_headers) GROUP BY 1) RIGHT JOIN (SELECT 1) ON true
    UNION ALL
    SELECT 'order_items', 'product_id', 'products', v, n
    FROM (SELECT product_id AS v, count(*) AS n FROM order_items WHERE product_id IS NOT NULL
          AND product_id NOT IN (SELECT product_id FROM products) GROUP BY 1) RIGHT JOIN (SELECT 1) ON true
    UNION ALL
    SELECT 'products', 'subcategory_id', 'subcategories', v, n
    FROM (SELECT subcategory_id AS v, count(*) AS n FROM products WHERE subcategory_id IS NOT NULL
          AND subcategory_id NOT IN (SELECT subcategory_id FROM subcategories) GROUP BY 1) RIGHT JOIN (SELECT 1) ON true
    UNION ALL
    SELECT 'subcategories', 'category_id', 'categories', v, n
    FROM (SELECT category_id AS v, count(*) AS n FROM subcategories WHERE category_id IS NOT NULL
          AND category_id NOT IN (SELECT category_id FROM categories) GROUP BY 1) RIGHT JOIN (SELECT 1) ON true
    UNION ALL
    SELECT 'branches', 'city_id', 'cities', v, n
    FROM (SELECT city_id AS v, count(*) AS n FROM branches WHERE city_id IS NOT NULL
          AND city_id NOT IN (SELECT city_id FROM cities) GROUP BY 1) RIGHT JOIN (SELECT 1) ON true
    UNION ALL
    SELECT 'cities', 'state_id', 'states', v, n
    FROM (SELECT state_id AS v, count(*) AS n FROM cities WHERE state_id IS NOT NULL
          AND state_id NOT IN (SELECT state_id FROM states) GROUP BY 1) RIGHT JOIN (SELECT 1) ON true
) GROUP BY child_table, child_column, parent_table
