SELECT 'order_headers' AS table_name, 'order_id' AS column_name, count(*) AS row_count, count(*) - count(order_id) AS null_count, count(DISTINCT order_id) AS distinct_values, CAST(min(NULL) AS INTEGER) AS min_length, CAST(max(NULL) AS INTEGER) AS max_length FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_date' AS column_name, count(*) AS row_count, count(*) - count(order_date) AS null_count, count(DISTINCT order_date) AS distinct_values, CAST(min(length(order_date)) AS INTEGER) AS min_length, CAST(max(length(order_date)) AS INTEGER) AS max_length FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'partner_id' AS column_name, count(*) AS row_count, count(*) - count(partner_id) AS null_count, count(DISTINCT partner_id) AS distinct_values, CAST(min(NULL) AS INTEGER) AS min_length, CAST(max(NULL) AS INTEGER) AS max_length FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, count(*) - count(customer_id) AS null_count, count(DISTINCT customer_id) AS distinct_values, CAST(min(NULL) AS INTEGER) AS min_length, CAST(max(NULL) AS INTEGER) AS max_length FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'branch_id' AS column_name, count(*) AS row_count, count(*) - count(branch_id) AS null_count, count(DISTINCT branch_id) AS distinct_values, CAST(min(NULL) AS INTEGER) AS min_length, CAST(max(NULL) AS INTEGER) AS max_length FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'amount_paid' AS column_name, count(*) AS row_count, count(*) - count(amount_paid) AS null_count, count(DISTINCT amount_paid) AS distinct_values, CAST(min(NULL) AS INTEGER) AS min_length, CAST(max(NULL) AS INTEGER) AS max_length FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'source_file' AS column_name, count(*) AS row_count, count(*) - count(source_file) AS null_count, count(DISTINCT source_file) AS distinct_values, CAST(min(length(source_file)) AS INTEGER) AS min_length, CAST(max(length(source_file)) AS INTEGER) AS max_length FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'received_at' AS column_name, count(*) AS row_count, count(*) - count(received_at) AS null_count, count(DISTINCT received_at) AS distinct_values, CAST(min(NULL) AS INTEGER) AS min_length, CAST(max(NULL) AS INTEGER) AS max_length FROM order_headers
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, count(*) AS row_count, count(*) - count(order_id) AS null_count, count(DISTINCT order_id) AS distinct_values, CAST(min(NULL) AS INTEGER) AS min_length, CAST(max(NULL) AS INTEGER) AS max_length FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, count(*) AS row_count, count(*) - count(product_id) AS null_count, count(DISTINCT product_id) AS distinct_values, CAST(min(NULL) AS INTEGER) AS min_length, CAST(max(NULL) AS INTEGER) AS max_length FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'quantity' AS column_name, count(*) AS row_count, count(*) - count(quantity) AS null_count, count(DISTINCT quantity) AS distinct_values, CAST(min(NULL) AS INTEGER) AS min_length, CAST(max(NULL) AS INTEGER) AS max_length FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'unit_price' AS column_name, count(*) AS row_count, count(*) - count(unit_price) AS null_count, count(DISTINCT unit_price) AS distinct_values, CAST(min(NULL) AS INTEGER) AS min_length, CAST(max(NULL) AS INTEGER) AS max_length FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'source_file' AS column_name, count(*) AS row_count, count(*) - count(source_file) AS null_count, count(DISTINCT source_file) AS distinct_values, CAST(min(length(source_file)) AS INTEGER) AS min_length, CAST(max(length(source_file)) AS INTEGER) AS max_length FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'received_at' AS column_name, count(*) AS row_count, count(*) - count(received_at) AS null_count, count(DISTINCT received_at) AS distinct_values, CAST(min(NULL) AS INTEGER) AS min_length, CAST(max(NULL) AS INTEGER) AS max_length FROM order_items
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, count(*) AS row_count, count(*) - count(product_id) AS null_count, count(DISTINCT product_id) AS distinct_values, CAST(min(NULL) AS INTEGER) AS min_length, CAST(max(NULL) AS INTEGER) AS max_length FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name' AS column_name, count(*) AS row_count, count(*) - count(product_name) AS null_count, count(DISTINCT product_name) AS distinct_values, CAST(min(length(product_name)) AS INTEGER) AS min_length, CAST(max(length(product_name)) AS INTEGER) AS max_length FROM products
UNION ALL
SELECT 'products' AS table_name, 'subcategory_id' AS column_name, count(*) AS row_count, count(*) - count(subcategory_id) AS null_count, count(DISTINCT subcategory_id) AS distinct_values, CAST(min(NULL) AS INTEGER) AS min_length, CAST(max(NULL) AS INTEGER) AS max_length FROM products
UNION ALL
SELECT 'subcategories' AS table_name, 'subcategory_id' AS column_name, count(*) AS row_count, count(*) - count(subcategory_id) AS null_count, count(DISTINCT subcategory_id) AS distinct_values, CAST(min(NULL) AS INTEGER) AS min_length, CAST(max(NULL) AS INTEGER) AS max_length FROM subcategories
UNION ALL
SELECT 'subcategories' AS table_name, 'subcategory_name' AS column_name, count(*) AS row_count, count(*) - count(subcategory_name) AS null_count, count(DISTINCT subcategory_name) AS distinct_values, CAST(min(length(subcategory_name)) AS INTEGER) AS min_length, CAST(max(length(subcategory_name)) AS INTEGER) AS max_length FROM subcategories
UNION ALL
SELECT 'subcategories' AS table_name, 'category_id' AS column_name, count(*) AS row_count, count(*) - count(category_id) AS null_count, count(DISTINCT category_id) AS distinct_values, CAST(min(NULL) AS INTEGER) AS min_length, CAST(max(NULL) AS INTEGER) AS max_length FROM subcategories
UNION ALL
SELECT 'categories' AS table_name, 'category_id' AS column_name, count(*) AS row_count, count(*) - count(category_id) AS null_count, count(DISTINCT category_id) AS distinct_values, CAST(min(NULL) AS INTEGER) AS min_length, CAST(max(NULL) AS INTEGER) AS max_length FROM categories
UNION ALL
SELECT 'categories' AS table_name, 'category_name' AS column_name, count(*) AS row_count, count(*) - count(category_name) AS null_count, count(DISTINCT category_name) AS distinct_values, CAST(min(length(category_name)) AS INTEGER) AS min_length, CAST(max(length(category_name)) AS INTEGER) AS max_length FROM categories
UNION ALL
SELECT 'categories' AS table_name, 'partner_rate' AS column_name, count(*) AS row_count, count(*) - count(partner_rate) AS null_count, count(DISTINCT partner_rate) AS distinct_values, CAST(min(NULL) AS INTEGER) AS min_length, CAST(max(NULL) AS INTEGER) AS max_length FROM categories
UNION ALL
SELECT 'partners' AS table_name, 'partner_id' AS column_name, count(*) AS row_count, count(*) - count(partner_id) AS null_count, count(DISTINCT partner_id) AS distinct_values, CAST(min(NULL) AS INTEGER) AS min_length, CAST(max(NULL) AS INTEGER) AS max_length FROM partners
UNION ALL
SELECT 'partners' AS table_name, 'partner_name' AS column_name, count(*) AS row_count, count(*) - count(partner_name) AS null_count, count(DISTINCT partner_name) AS distinct_values, CAST(min(length(partner_name)) AS INTEGER) AS min_length, CAST(max(length(partner_name)) AS INTEGER) AS max_length FROM partners
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, count(*) - count(customer_id) AS null_count, count(DISTINCT customer_id) AS distinct_values, CAST(min(NULL) AS INTEGER) AS min_length, CAST(max(NULL) AS INTEGER) AS max_length FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_name' AS column_name, count(*) AS row_count, count(*) - count(customer_name) AS null_count, count(DISTINCT customer_name) AS distinct_values, CAST(min(length(customer_name)) AS INTEGER) AS min_length, CAST(max(length(customer_name)) AS INTEGER) AS max_length FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'gold_flag' AS column_name, count(*) AS row_count, count(*) - count(gold_flag) AS null_count, count(DISTINCT gold_flag) AS distinct_values, CAST(min(length(gold_flag)) AS INTEGER) AS min_length, CAST(max(length(gold_flag)) AS INTEGER) AS max_length FROM customers
UNION ALL
SELECT 'branches' AS table_name, 'branch_id' AS column_name, count(*) AS row_count, count(*) - count(branch_id) AS null_count, count(DISTINCT branch_id) AS distinct_values, CAST(min(NULL) AS INTEGER) AS min_length, CAST(max(NULL) AS INTEGER) AS max_length FROM branches
UNION ALL
SELECT 'branches' AS table_name, 'branch_name' AS column_name, count(*) AS row_count, count(*) - count(branch_name) AS null_count, count(DISTINCT branch_name) AS distinct_values, CAST(min(length(branch_name)) AS INTEGER) AS min_length, CAST(max(length(branch_name)) AS INTEGER) AS max_length FROM branches
UNION ALL
SELECT 'branches' AS table_name, 'city_id' AS column_name, count(*) AS row_count, count(*) - count(city_id) AS null_count, count(DISTINCT city_id) AS distinct_values, CAST(min(NULL) AS INTEGER) AS min_length, CAST(max(NULL) AS INTEGER) AS max_length FROM branches
UNION ALL
SELECT 'cities' AS table_name, 'city_id' AS column_name, count(*) AS row_count, count(*) - count(city_id) AS null_count, count(DISTINCT city_id) AS distinct_values, CAST(min(NULL) AS INTEGER) AS min_length, CAST(max(NULL) AS INTEGER) AS max_length FROM cities
UNION ALL
SELECT 'cities' AS table_name, 'city_name' AS column_name, count(*) AS row_count, count(*) - count(city_name) AS null_count, count(DISTINCT city_name) AS distinct_values, CAST(min(length(city_name)) AS INTEGER) AS min_length, CAST(max(length(city_name)) AS INTEGER) AS max_length FROM cities
UNION ALL
SELECT 'cities' AS table_name, 'state_id' AS column_name, count(*) AS row_count, count(*) - count(state_id) AS null_count, count(DISTINCT state_id) AS distinct_values, CAST(min(NULL) AS INTEGER) AS min_length, CAST(max(NULL) AS INTEGER) AS max_length FROM cities
UNION ALL
SELECT 'states' AS table_name, 'state_id' AS column_name, count(*) AS row_count, count(*) - count(state_id) AS null_count, count(DISTINCT state_id) AS distinct_values, CAST(min(NULL) AS INTEGER) AS min_length, CAST(max(NULL) AS INTEGER) AS max_length FROM states
UNION ALL
SELECT 'states' AS table_name, 'state_code' AS column_name, count(*) AS row_count, count(*) - count(state_code) AS null_count, count(DISTINCT state_code) AS distinct_values, CAST(min(length(state_code)) AS INTEGER) AS min_length, CAST(max(length(state_code)) AS INTEGER) AS max_length FROM states
