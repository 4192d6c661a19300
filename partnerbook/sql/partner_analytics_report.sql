, bought AS (
    SELECT partner_id, customer_id, order_day, strftime(order_day, '%Y-%m') AS month,
           lag(order_day) OVER (PARTITION BY partner_id, customer_id ORDER BY order_day) AS before
    FROM (SELECT DISTINCT partner_id, customer_id, order_day FROM cur_h)
),
told AS (
    SELECT b.*, order_day - before AS gap, before IS NULL AS is_new, coalesce(g.gold, false) AS gold
    FROM bought b LEFT JOIN gold_status g ON g.customer_id = b.customer_id
),
per_partner AS (
    SELECT partner_id, month, count(DISTINCT customer_id) AS customers, count(*) FILTER (is_new) AS new_customers,
           count(*) FILTER (is_new AND gold) / nullif(count(*) FILTER (is_new), 0) AS gold_share,
           quantile_cont(gap, 0.5)::DOUBLE AS repurchase_days
    FROM told GROUP BY partner_id, month
),
overall AS (
    SELECT month, count(DISTINCT (partner_id, customer_id)) AS customers, count(*) FILTER (is_new) AS new_customers,
           count(*) FILTER (is_new AND gold) / nullif(count(*) FILTER (is_new), 0) AS gold_share,
           quantile_cont(gap, 0.5)::DOUBLE AS repurchase_days
    FROM told GROUP BY month
)
SELECT p.partner_id, p.month, p.customers, p.new_customers,
       (p.customers - p.new_customers) / p.customers AS returning_share, p.gold_share, p.repurchase_days,
       (o.customers - o.new_customers) / o.customers AS market_returning_share,
       o.gold_share AS market_gold_share, o.repurchase_days AS market_repurchase_days
FROM per_partner p JOIN overall o ON o.month = p.month
