SELECT partner_id, count(*) AS intervals, count(DISTINCT customer_id) AS repeat_customers,
       avg(gap) AS mean_days, CAST(quantile_cont(gap, 0.5) AS DOUBLE) AS median_days
FROM (SELECT partner_id, customer_id,
             order_day - lag(order_day) OVER (PARTITION BY partner_id, customer_id ORDER BY order_day) AS gap
      FROM (SELECT DISTINCT partner_id, customer_id, order_day FROM cur_h))
WHERE gap IS NOT NULL GROUP BY partner_id
