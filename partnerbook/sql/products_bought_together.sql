, held AS (SELECT DISTINCT order_id, product_id FROM cur_i),
popular AS (SELECT product_id, count(*) AS orders FROM held GROUP BY product_id)
SELECT p.product_a, p.product_b, p.orders_together, a.orders AS orders_a, b.orders AS orders_b,
       p.orders_together * (SELECT count(DISTINCT order_id) FROM held)::DOUBLE / (a.orders::DOUBLE * b.orders) AS lift
FROM (
    SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
    FROM held x JOIN held y ON x.order_id = y.order_id AND x.product_id < y.product_id
    GROUP BY ALL
) p
JOIN popular a ON a.product_id = p.product_a
JOIN popular b ON b.product_id = p.product_b
