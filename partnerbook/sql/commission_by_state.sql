SELECT s.state_code, strftime(c.order_day, '%Y-%m') AS month,
       CAST(sum(c.order_value) AS DECIMAL(38,2)) AS revenue,
       CAST(round(sum(c.commission), 2) AS DECIMAL(38,2)) AS commission,
       count(DISTINCT c.order_id) AS orders, count(DISTINCT c.partner_id) AS partners
FROM commission c JOIN state_clean s ON c.state_id = s.state_id
GROUP BY 1, 2
