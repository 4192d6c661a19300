SELECT c.category_id, strftime(c.order_day, '%Y-%m') AS month, min(k.category_name) AS category_name,
       CAST(sum(c.order_value) AS DECIMAL(38,2)) AS revenue,
       CAST(round(sum(c.commission), 2) AS DECIMAL(38,2)) AS commission,
       count(DISTINCT c.order_id) AS orders
FROM commission c LEFT JOIN categories k ON c.category_id = k.category_id
GROUP BY 1, 2
