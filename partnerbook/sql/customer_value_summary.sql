SELECT customer_id, count(DISTINCT order_id) AS orders, count(DISTINCT partner_id) AS partners,
       count(DISTINCT order_day) AS purchase_days, CAST(sum(amount_paid) AS DECIMAL(38,2)) AS total_paid,
       min(order_day) AS first_day, max(order_day) AS last_day
FROM cur_h GROUP BY customer_id
