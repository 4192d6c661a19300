SELECT product_id, count(*) AS intervals, count(DISTINCT customer_id) AS repeat_customers,
       avg(gap) AS mean_days, CAST(quantile_cont(gap, 0.5) AS DOUBLE) AS median_days
FROM (SELECT product_id, customer_id,
             order_day - lag(order_day) OVER (PARTITION BY product_id, customer_id ORDER BY order_day) AS gap
      FROM (SELECT DISTINCT product_id, customer_id, order_day FROM normalized))
WHERE gap IS NOT NULL GROUP BY product_id
