SELECT partner_id, strftime(m, '%Y-%m') AS month, count(*) AS customers,
       count(*) FILTER (WHERE m = first_m) AS new_customers,
       count(*) - count(*) FILTER (WHERE m = first_m) AS returning_customers
FROM (SELECT DISTINCT partner_id, customer_id, date_trunc('month', order_day) AS m,
             min(date_trunc('month', order_day)) OVER (PARTITION BY partner_id, customer_id) AS first_m
      FROM cur_h)
GROUP BY 1, 2
