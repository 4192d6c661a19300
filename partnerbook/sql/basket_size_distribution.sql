SELECT strftime(order_day, '%Y-%m') AS month, item_count, count(*) AS baskets,
       count(*) FILTER (WHERE value_matches) AS matching_baskets,
       CAST(sum(basket_value) AS DECIMAL(38,2)) AS basket_value
FROM (SELECT order_id, partner_id, min(order_day) AS order_day, count(*) AS item_count,
             CAST(sum(line_total) AS DECIMAL(18,2)) AS basket_value,
             coalesce(CAST(sum(line_total) AS DECIMAL(18,2)) = min(amount_paid), false) AS value_matches
      FROM attributed GROUP BY order_id, partner_id)
GROUP BY 1, 2
