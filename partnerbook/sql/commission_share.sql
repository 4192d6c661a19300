SELECT r.partner_id, r.month, v.revenue, r.payable,
       CASE WHEN v.revenue <> 0 THEN CAST(r.payable AS DOUBLE) / CAST(v.revenue AS DOUBLE) END AS share
FROM report r
LEFT JOIN (SELECT partner_id, strftime(order_day, '%Y-%m') AS month,
                  CAST(sum(order_value) AS DECIMAL(38,2)) AS revenue
           FROM normalized GROUP BY 1, 2) v
  ON r.partner_id = v.partner_id AND r.month = v.month
