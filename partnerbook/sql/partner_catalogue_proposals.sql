, sold AS (SELECT DISTINCT partner_id, product_id, subcategory_id FROM normalized),
soon AS (
    SELECT product_id, count(*) AS intervals, quantile_cont(gap, 0.5)::DOUBLE AS median_days
    FROM (SELECT product_id,
                 order_day - lag(order_day) OVER (PARTITION BY product_id, customer_id ORDER BY order_day) AS gap
          FROM (SELECT DISTINCT product_id, customer_id, order_day FROM normalized))
    WHERE gap IS NOT NULL GROUP BY product_id
),
offers AS (
    SELECT DISTINCT p.partner_id, s.product_id, s.subcategory_id, soon.median_days, soon.intervals
    FROM (SELECT DISTINCT partner_id, subcategory_id FROM sold) p
    JOIN (SELECT DISTINCT product_id, subcategory_id FROM sold) s ON s.subcategory_id = p.subcategory_id
    JOIN soon ON soon.product_id = s.product_id
    WHERE NOT EXISTS (SELECT 1 FROM sold o WHERE o.partner_id = p.partner_id AND o.product_id = s.product_id)
)
SELECT partner_id,
       row_number() OVER (PARTITION BY partner_id ORDER BY median_days, intervals DESC, product_id) AS rank,
       product_id, subcategory_id, median_days, intervals
FROM offers QUALIFY rank <= 10
