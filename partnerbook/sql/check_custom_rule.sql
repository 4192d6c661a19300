SELECT rule_name, table_name, violations, violations = 0 AS passed FROM (
    SELECT 'positive_quantity' AS rule_name, 'order_items' AS table_name,
           count(*) FILTER (WHERE NOT coalesce(quantity >= 1, false)) AS violations FROM order_items
    UNION ALL
    SELECT 'non_negative_amount', 'order_headers',
           count(*) FILTER (WHERE NOT coalesce(amount_paid >= 0, false)) FROM order_headers
    UNION ALL
    SELECT 'rate_in_range', 'categories',
           count(*) FILTER (WHERE NOT coalesce(partner_rate BETWEEN 0 AND 100, false)) FROM categories
)
