SELECT strftime(order_day, '%Y-%m') AS month, 'subcategory' AS level, category_id, subcategory_id,
       CAST(sum(order_value) AS DECIMAL(38,2)) AS revenue,
       CAST(round(sum(commission), 2) AS DECIMAL(38,2)) AS commission
FROM commission GROUP BY 1, 3, 4
UNION ALL
SELECT strftime(order_day, '%Y-%m'), 'category', category_id, NULL,
       CAST(sum(order_value) AS DECIMAL(38,2)), CAST(round(sum(commission), 2) AS DECIMAL(38,2))
FROM commission GROUP BY 1, 3
UNION ALL
SELECT strftime(order_day, '%Y-%m'), 'all', NULL, NULL,
       CAST(sum(order_value) AS DECIMAL(38,2)), CAST(round(sum(commission), 2) AS DECIMAL(38,2))
FROM commission GROUP BY 1
