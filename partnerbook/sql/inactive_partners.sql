SELECT p.partner_id, p.partner_name, l.last_sale_day,
       CAST(DATE '2023-01-01' - l.last_sale_day AS INTEGER) AS idle_days
FROM partners p
LEFT JOIN (SELECT partner_id, max(order_day) AS last_sale_day FROM cur_h
           WHERE order_day < DATE '2023-01-01' GROUP BY partner_id) l ON p.partner_id = l.partner_id
WHERE l.last_sale_day IS NULL OR DATE '2023-01-01' - l.last_sale_day >= 30
