SELECT n.partner_id, strftime(n.order_day, '%Y-%m') AS month,
       CAST(sum(n.order_value) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(sum(n.order_value) FILTER (WHERE g.gold), 0) AS DECIMAL(38,2)) AS gold_revenue,
       CASE WHEN sum(n.order_value) <> 0
            THEN CAST(coalesce(sum(n.order_value) FILTER (WHERE g.gold), 0) AS DOUBLE)
                 / CAST(sum(n.order_value) AS DOUBLE) END AS gold_share
FROM normalized n LEFT JOIN gold_status g ON n.customer_id = g.customer_id
GROUP BY 1, 2
