SELECT 'order_headers' AS table_name, source_file, CAST(sum(n - 1) AS BIGINT) AS repeated_rows,
       count(*) AS distinct_rows_affected
FROM (SELECT source_file, count(*) AS n FROM order_headers
      GROUP BY order_id, order_date, partner_id, customer_id, branch_id, amount_paid, source_file, received_at
      HAVING count(*) > 1) GROUP BY source_file
UNION ALL
SELECT 'order_items', source_file, CAST(sum(n - 1) AS BIGINT), count(*)
FROM (SELECT source_file, count(*) AS n FROM order_items
      GROUP BY order_id, product_id, quantity, unit_price, source_file, received_at
      HAVING count(*) > 1) GROUP BY source_file
