SELECT order_id, count(DISTINCT amount_double) AS distinct_totals, count(DISTINCT product_id) AS matched_products
FROM pairs_aw GROUP BY order_id
HAVING count(DISTINCT amount_double) < count(DISTINCT product_id)
