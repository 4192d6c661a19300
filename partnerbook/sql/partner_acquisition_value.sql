, acquired AS (
    SELECT DISTINCT h.customer_id, h.partner_id, f.first_day
    FROM cur_h h JOIN (SELECT customer_id, min(order_day) AS first_day FROM cur_h GROUP BY customer_id) f
      ON f.customer_id = h.customer_id AND f.first_day = h.order_day
)
SELECT a.partner_id, count(DISTINCT a.customer_id) AS acquired_customers,
       coalesce(sum(c.commission) FILTER (c.partner_id = a.partner_id), 0) AS own_commission,
       coalesce(sum(c.commission) FILTER (c.partner_id <> a.partner_id AND c.order_day > a.first_day), 0)
         AS later_commission_elsewhere
FROM acquired a LEFT JOIN commission c ON c.customer_id = a.customer_id
GROUP BY a.partner_id
