SELECT coalesce(h.month, i.month) AS month,
       coalesce(h.headers, 0) AS headers, coalesce(h.attributed_headers, 0) AS attributed_headers,
       coalesce(h.untrackable_headers, 0) AS untrackable_headers,
       coalesce(h.headers - h.attributed_headers - h.untrackable_headers, 0) AS unmatched_headers,
       coalesce(i.items, 0) AS items, coalesce(i.attributed_items_count, 0) AS attributed_items_count,
       CAST(coalesce(i.value, 0) AS DECIMAL(38,2)) AS value,
       CAST(coalesce(i.attributed_value, 0) AS DECIMAL(38,2)) AS attributed_value
FROM (
    SELECT strftime(h.order_day, '%Y-%m') AS month, count(*) AS headers,
           count(*) FILTER (WHERE a.hit) AS attributed_headers,
           count(*) FILTER (WHERE a.hit IS NULL AND u.order_id IS NOT NULL) AS untrackable_headers
    FROM cur_h h
    LEFT JOIN (SELECT DISTINCT order_id, partner_id, customer_id, branch_id, amount_paid, true AS hit
               FROM attributed) a
      ON h.order_id = a.order_id AND h.partner_id = a.partner_id AND h.customer_id = a.customer_id
     AND h.branch_id = a.branch_id AND h.amount_paid = a.amount_paid
    LEFT JOIN untrack u ON h.order_id = u.order_id
    GROUP BY 1
) h
FULL JOIN (
    SELECT strftime(i.order_day, '%Y-%m') AS month, count(*) AS items,
           count(*) FILTER (WHERE a.hit) AS attributed_items_count,
           sum(i.line_total) AS value, coalesce(sum(i.line_total) FILTER (WHERE a.hit), 0) AS attributed_value
    FROM cur_i i
    LEFT JOIN (SELECT DISTINCT order_id, product_id, quantity, unit_price, true AS hit FROM attributed) a
      ON i.order_id = a.order_id AND i.product_id = a.product_id AND i.quantity = a.quantity
     AND i.unit_price = a.unit_price
    GROUP BY 1
) i ON h.month = i.month
