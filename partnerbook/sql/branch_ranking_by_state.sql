SELECT state_code, year, branch_id, revenue,
       CAST(rank() OVER (PARTITION BY state_code, year ORDER BY revenue DESC) AS INTEGER) AS rank
FROM (SELECT s.state_code, CAST(year(n.order_day) AS INTEGER) AS year, n.branch_id,
             CAST(sum(n.order_value) AS DECIMAL(38,2)) AS revenue
      FROM normalized n JOIN state_clean s ON n.state_id = s.state_id GROUP BY 1, 2, 3)
