SELECT order_id, min(order_day) AS order_day, count(*) AS lines,
       CAST(sum(order_value) AS DECIMAL(38,2)) AS order_value,
       CAST(sum(commission) AS DECIMAL(38,6)) AS commission
FROM commission
WHERE partner_id = (SELECT partner_id FROM commission GROUP BY partner_id ORDER BY count(*) DESC, partner_id LIMIT 1)
  AND order_day BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
GROUP BY order_id
