SELECT o.partner_id, o.product_id, o.month, o.units, o.value / o.units AS own_price,
       count(*) AS rivals, sum(r.value) / sum(r.units) AS rival_price,
       (o.value / o.units) / nullif(sum(r.value) / sum(r.units), 0) AS price_ratio
FROM (SELECT partner_id, product_id, strftime(order_day, '%Y-%m') AS month, sum(quantity) AS units,
             CAST(sum(line_total) AS DOUBLE) AS value FROM attributed GROUP BY ALL) o
JOIN (SELECT partner_id, product_id, strftime(order_day, '%Y-%m') AS month, sum(quantity) AS units,
             CAST(sum(line_total) AS DOUBLE) AS value FROM attributed GROUP BY ALL) r
  ON o.product_id = r.product_id AND o.month = r.month AND o.partner_id <> r.partner_id
GROUP BY o.partner_id, o.product_id, o.month, o.units, o.value
