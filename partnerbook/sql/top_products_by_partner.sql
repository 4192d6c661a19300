SELECT partner_id, rank, product_id, revenue, units FROM (
    SELECT partner_id, product_id, CAST(sum(order_value) AS DECIMAL(38,2)) AS revenue,
           CAST(sum(units) AS BIGINT) AS units,
           CAST(row_number() OVER (PARTITION BY partner_id ORDER BY sum(order_value) DESC, product_id) AS INTEGER) AS rank
    FROM normalized GROUP BY partner_id, product_id) WHERE rank <= 5
