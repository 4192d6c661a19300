SELECT strftime(o.order_day, '%Y-%m') AS month, count(*) AS orders,
       count(*) FILTER (WHERE CAST(d.first_received AS DATE) - o.order_day > 2) AS late_orders,
       count(*) FILTER (WHERE d.deliveries > 1) AS corrected_orders,
       CAST(max(CAST(d.first_received AS DATE) - o.order_day) AS INTEGER) AS max_delay_days,
       count(*) FILTER (WHERE CAST(d.first_received AS DATE) > last_day(o.order_day)) AS late_after_month_end
FROM cur_day o
JOIN (SELECT order_id, min(received_at) AS first_received, count(DISTINCT received_at) AS deliveries
      FROM order_headers GROUP BY order_id) d ON o.order_id = d.order_id
GROUP BY 1
