SELECT partner_id, count(*) AS orders,
       list_sort(list(delay))[(50 * count(*) + 99) // 100] AS p50_days,
       list_sort(list(delay))[(90 * count(*) + 99) // 100] AS p90_days,
       list_sort(list(delay))[(99 * count(*) + 99) // 100] AS p99_days,
       max(delay) AS max_days, count(*) FILTER (WHERE delay > 2) AS late_orders
FROM (SELECT DISTINCT h.order_id, h.partner_id, CAST(d.first_received AS DATE) - h.order_day AS delay
      FROM cur_h h
      JOIN (SELECT order_id, min(received_at) AS first_received FROM order_headers GROUP BY order_id) d
        ON h.order_id = d.order_id)
GROUP BY partner_id
