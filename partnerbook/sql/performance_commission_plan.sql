, sales AS (
    SELECT r.partner_id, r.month, s.revenue, r.payable,
           CASE WHEN s.revenue >= 100000 THEN 1.0 WHEN s.revenue >= 10000 THEN 0.5 ELSE 0.0 END::DOUBLE AS discount
    FROM report r JOIN (
        SELECT partner_id, strftime(order_day, '%Y-%m') AS month, sum(order_value) AS revenue
        FROM commission GROUP BY ALL
    ) s ON s.partner_id = r.partner_id AND s.month = r.month
),
one_rate AS (
    SELECT (100 * sum(payable)::DOUBLE + sum(revenue * discount)) / nullif(sum(revenue)::DOUBLE, 0) AS base FROM sales
)
SELECT partner_id, month, revenue, payable, base - discount AS plan_rate,
       revenue * (base - discount) / 100 AS plan_payable
FROM sales CROSS JOIN one_rate
