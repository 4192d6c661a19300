SELECT a.product_id, count(*) AS acquired_customers,
       count(*) FILTER (WHERE coalesce(g.gold, false)) AS gold_customers,
       count(*) FILTER (WHERE coalesce(g.gold, false)) / count(*) AS gold_share
FROM (SELECT DISTINCT product_id, customer_id FROM (
          SELECT product_id, customer_id, order_day,
                 min(order_day) OVER (PARTITION BY customer_id, partner_id) AS first_day
          FROM normalized) WHERE order_day = first_day) a
LEFT JOIN gold_status g ON a.customer_id = g.customer_id
GROUP BY a.product_id
