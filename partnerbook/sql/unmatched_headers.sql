SELECT h.order_id, h.partner_id, h.amount_paid, h.order_day,
       CAST(coalesce((SELECT sum(i.line_total) FROM cur_i i
                      WHERE i.order_id = h.order_id
                        AND NOT EXISTS (SELECT 1 FROM cur_h h2 WHERE h2.order_id = i.order_id
                                        AND h2.amount_paid = i.line_total)), 0) AS DECIMAL(18,2))
         AS unattributed_value
FROM cur_h h JOIN hcount c ON h.order_id = c.order_id AND c.header_count > 1
WHERE h.order_id NOT IN (SELECT order_id FROM untrack)
  AND NOT EXISTS (SELECT 1 FROM cur_i i WHERE i.order_id = h.order_id AND i.line_total = h.amount_paid)
