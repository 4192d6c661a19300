SELECT coalesce(d.partner_id, w.partner_id) AS partner_id, coalesce(d.month, w.month) AS month,
       coalesce(CAST(d.payable AS DOUBLE), 0) AS documented_payable,
       coalesce(w.payable, 0) AS as_written_payable,
       coalesce(w.payable, 0) - coalesce(CAST(d.payable AS DOUBLE), 0) AS gap
FROM report d
FULL JOIN (SELECT partner_id, strftime(order_day, '%Y-%m') AS month, sum(payable) AS payable
           FROM daily_aw WHERE order_day IS NOT NULL GROUP BY 1, 2) w
  ON d.partner_id = w.partner_id AND d.month = w.month
