SELECT h.order_id, h.order_day, h.header_rows, coalesce(i.item_rows, 0) AS item_rows,
       h.header_total, CAST(coalesce(i.item_total, 0) AS DECIMAL(38,2)) AS item_total,
       CAST(h.header_total - coalesce(i.item_total, 0) AS DECIMAL(38,2)) AS difference,
       h.header_total - coalesce(i.item_total, 0) = 0 AS balanced
FROM (SELECT order_id, min(order_day) AS order_day, count(*) AS header_rows,
             CAST(sum(amount_paid) AS DECIMAL(38,2)) AS header_total
      FROM cur_h GROUP BY order_id) h
LEFT JOIN (SELECT order_id, count(*) AS item_rows, sum(line_total) AS item_total
           FROM cur_i GROUP BY order_id) i ON h.order_id = i.order_id
