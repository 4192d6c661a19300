SELECT table_name, column_name, violations, violations = 0 AS passed FROM (
SELECT 'order_headers' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS violations FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_date' AS column_name, count(*) FILTER (WHERE order_date IS NULL OR order_date = '' OR lower(order_date) = 'nan') AS violations FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'partner_id' AS column_name, count(*) FILTER (WHERE partner_id IS NULL) AS violations FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'branch_id' AS column_name, count(*) FILTER (WHERE branch_id IS NULL) AS violations FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'amount_paid' AS column_name, count(*) FILTER (WHERE amount_paid IS NULL) AS violations FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'source_file' AS column_name, count(*) FILTER (WHERE source_file IS NULL OR source_file = '' OR lower(source_file) = 'nan') AS violations FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'received_at' AS column_name, count(*) FILTER (WHERE received_at IS NULL) AS violations FROM order_headers
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS violations FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS violations FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'quantity' AS column_name, count(*) FILTER (WHERE quantity IS NULL) AS violations FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'unit_price' AS column_name, count(*) FILTER (WHERE unit_price IS NULL) AS violations FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'source_file' AS column_name, count(*) FILTER (WHERE source_file IS NULL OR source_file = '' OR lower(source_file) = 'nan') AS violations FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'received_at' AS column_name, count(*) FILTER (WHERE received_at IS NULL) AS violations FROM order_items
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name' AS column_name, count(*) FILTER (WHERE product_name IS NULL OR product_name = '' OR lower(product_name) = 'nan') AS violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'subcategory_id' AS column_name, count(*) FILTER (WHERE subcategory_id IS NULL) AS violations FROM products
UNION ALL
SELECT 'subcategories' AS table_name, 'subcategory_id' AS column_name, count(*) FILTER (WHERE subcategory_id IS NULL) AS violations FROM subcategories
UNION ALL
SELECT 'subcategories' AS table_name, 'subcategory_name' AS column_name, count(*) FILTER (WHERE subcategory_name IS NULL OR subcategory_name = '' OR lower(subcategory_name) = 'nan') AS violations FROM subcategories
UNION ALL
SELECT 'subcategories' AS table_name, 'category_id' AS column_name, count(*) FILTER (WHERE category_id IS NULL) AS violations FROM subcategories
UNION ALL
SELECT 'categories' AS table_name, 'category_id' AS column_name, count(*) FILTER (WHERE category_id IS NULL) AS violations FROM categories
UNION ALL
SELECT 'categories' AS table_name, 'category_name' AS column_name, count(*) FILTER (WHERE category_name IS NULL OR category_name = '' OR lower(category_name) = 'nan') AS violations FROM categories
UNION ALL
SELECT 'categories' AS table_name, 'partner_rate' AS column_name, count(*) FILTER (WHERE partner_rate IS NULL) AS violations FROM categories
UNION ALL
SELECT 'partners' AS table_name, 'partner_id' AS column_name, count(*) FILTER (WHERE partner_id IS NULL) AS violations FROM partners
UNION ALL
SELECT 'partners' AS table_name, 'partner_name' AS column_name, count(*) FILTER (WHERE partner_name IS NULL OR partner_name = '' OR lower(partner_name) = 'nan') AS violations FROM partners
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_name' AS column_name, count(*) FILTER (WHERE customer_name IS NULL OR customer_name = '' OR lower(customer_name) = 'nan') AS violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'gold_flag' AS column_name, count(*) FILTER (WHERE gold_flag IS NULL OR gold_flag = '' OR lower(gold_flag) = 'nan') AS violations FROM customers
UNION ALL
SELECT 'branches' AS table_name, 'branch_id' AS column_name, count(*) FILTER (WHERE branch_id IS NULL) AS violations FROM branches
UNION ALL
SELECT 'branches' AS table_name, 'branch_name' AS column_name, count(*) FILTER (WHERE branch_name IS NULL OR branch_name = '' OR lower(branch_name) = 'nan') AS violations FROM branches
UNION ALL
SELECT 'branches' AS table_name, 'city_id' AS column_name, count(*) FILTER (WHERE city_id IS NULL) AS violations FROM branches
UNION ALL
SELECT 'cities' AS table_name, 'city_id' AS column_name, count(*) FILTER (WHERE city_id IS NULL) AS violations FROM cities
UNION ALL
SELECT 'cities' AS table_name, 'city_name' AS column_name, count(*) FILTER (WHERE city_name IS NULL OR city_name = '' OR lower(city_name) = 'nan') AS violations FROM cities
UNION ALL
SELECT 'cities' AS table_name, 'state_id' AS column_name, count(*) FILTER (WHERE state_id IS NULL) AS violations FROM cities
UNION ALL
SELECT 'states' AS table_name, 'state_id' AS column_name, count(*) FILTER (WHERE state_id IS NULL) AS violations FROM states
UNION ALL
SELECT 'states' AS table_name, 'state_code' AS column_name, count(*) FILTER (WHERE state_code IS NULL OR state_code = '' OR lower(state_code) = 'nan') AS violations FROM states
)
