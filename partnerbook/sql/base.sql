-- Shared definitions for the reference SQL of the queries, in DuckDB dialect, over
-- views named after the landing tables. Each query file is the final SELECT.
hdr_latest AS (
    SELECT DISTINCT h.order_id, h.order_date, h.partner_id, h.customer_id, h.branch_id,
           h.amount_paid, h.source_file, h.received_at,
           CASE WHEN regexp_full_match(substr(h.order_date, 1, 10), '\d{4}-\d{2}-\d{2}')
                THEN try_strptime(substr(h.order_date, 1, 10), '%Y-%m-%d')::DATE END AS order_day
    FROM order_headers h
    JOIN (SELECT order_id, max(received_at) AS latest_at FROM order_headers GROUP BY order_id) m
      ON h.order_id = m.order_id AND h.received_at = m.latest_at
),
itm_latest AS (
    SELECT DISTINCT i.order_id, i.product_id, i.quantity, i.unit_price, i.source_file, i.received_at
    FROM order_items i
    JOIN (SELECT order_id, max(received_at) AS latest_at FROM order_headers GROUP BY order_id) m
      ON i.order_id = m.order_id AND i.received_at = m.latest_at
),
bad_orders AS (
    SELECT order_id FROM hdr_latest
    WHERE partner_id IS NULL OR customer_id IS NULL OR amount_paid IS NULL OR order_day IS NULL
    UNION
    SELECT order_id FROM itm_latest
    WHERE product_id IS NULL OR unit_price IS NULL OR quantity IS NULL OR quantity < 1
),
cur_h AS (
    SELECT order_id, partner_id, customer_id, branch_id, amount_paid, order_day, received_at
    FROM hdr_latest WHERE order_id NOT IN (SELECT order_id FROM bad_orders)
),
cur_day AS (SELECT order_id, min(order_day) AS order_day FROM cur_h GROUP BY order_id),
cur_i AS (
    SELECT i.order_id, i.product_id, i.quantity, i.unit_price,
           CAST(i.quantity * i.unit_price AS DECIMAL(18,2)) AS line_total, d.order_day, i.received_at
    FROM itm_latest i JOIN cur_day d ON i.order_id = d.order_id
),
hcount AS (SELECT order_id, count(*) AS header_count FROM cur_h GROUP BY order_id),
pairs AS (
    SELECT h.order_id, h.partner_id, h.customer_id, h.branch_id, h.order_day, h.amount_paid,
           i.product_id, i.quantity, i.unit_price, i.line_total
    FROM cur_h h JOIN hcount c ON h.order_id = c.order_id AND c.header_count > 1
    JOIN cur_i i ON i.order_id = h.order_id AND i.line_total = h.amount_paid
),
untrack AS (
    SELECT order_id, count(DISTINCT line_total) AS distinct_totals,
           count(DISTINCT product_id) AS matched_products
    FROM pairs GROUP BY order_id
    HAVING count(DISTINCT line_total) < count(DISTINCT product_id)
),
attributed AS (
    SELECT h.order_id, h.partner_id, h.customer_id, h.branch_id, h.order_day, h.amount_paid,
           i.product_id, i.quantity, i.unit_price, i.line_total
    FROM cur_h h JOIN hcount c ON h.order_id = c.order_id AND c.header_count = 1
    JOIN cur_i i ON i.order_id = h.order_id
    UNION ALL
    SELECT * FROM pairs WHERE order_id NOT IN (SELECT order_id FROM untrack)
),
prod_chain AS (
    SELECT p.product_id, s.subcategory_id, c.category_id
    FROM products p JOIN subcategories s ON p.subcategory_id = s.subcategory_id
    JOIN categories c ON s.category_id = c.category_id
),
geo_chain AS (
    SELECT b.branch_id, ci.city_id, st.state_id
    FROM branches b JOIN cities ci ON b.city_id = ci.city_id
    JOIN states st ON ci.state_id = st.state_id
),
normalized AS (
    SELECT a.order_id || '-' || a.product_id || '-' || a.partner_id AS order_key,
           a.order_id, a.partner_id, min(a.customer_id) AS customer_id, min(a.branch_id) AS branch_id,
           min(g.city_id) AS city_id, g.state_id, a.product_id, min(p.category_id) AS category_id,
           min(p.subcategory_id) AS subcategory_id, min(a.order_day) AS order_day,
           list(struct_pack(product_id := a.product_id, quantity := a.quantity, unit_price := a.unit_price)
                ORDER BY a.quantity, a.unit_price) AS items,
           CAST(sum(a.line_total) AS DECIMAL(18,2)) AS order_value,
           sum(a.quantity) AS units
    FROM attributed a JOIN prod_chain p ON a.product_id = p.product_id
    JOIN geo_chain g ON a.branch_id = g.branch_id
    GROUP BY a.order_id, a.product_id, a.partner_id, g.state_id
),
commission AS (
    SELECT n.*, c.partner_rate,
           CAST(n.order_value * c.partner_rate / 100 AS DECIMAL(38,6)) AS commission
    FROM normalized n LEFT JOIN categories c ON n.category_id = c.category_id
),
report AS (
    SELECT partner_id, strftime(order_day, '%Y-%m') AS month,
           CAST(round(sum(commission), 2) AS DECIMAL(18,2)) AS gross,
           CAST(floor(sum(commission) / 10000) * 100 AS BIGINT) AS bonus,
           CAST(round(sum(commission), 2) - floor(sum(commission) / 10000) * 100 AS DECIMAL(18,2)) AS payable
    FROM commission GROUP BY partner_id, strftime(order_day, '%Y-%m')
),
gold_status AS (
    SELECT customer_id,
           CASE WHEN bool_or(lower(trim(gold_flag)) IN ('1', 'true', 's')) THEN true
                WHEN bool_or(lower(trim(gold_flag)) IN ('0', 'false', 'n')) THEN false END AS gold,
           count(*) AS registrations,
           coalesce(bool_or(lower(trim(gold_flag)) IN ('1', 'true', 's')), false)
             AND coalesce(bool_or(lower(trim(gold_flag)) IN ('0', 'false', 'n')), false) AS conflicting
    FROM customers GROUP BY customer_id
),
state_clean AS (
    SELECT state_id, upper(regexp_replace(state_code, '^\s+|\s+$', '', 'g')) AS state_code
    FROM states
),
hdr_raw AS (
    SELECT *, CASE WHEN regexp_full_match(substr(order_date, 1, 10), '\d{4}-\d{2}-\d{2}')
                   THEN try_strptime(substr(order_date, 1, 10), '%Y-%m-%d')::DATE END AS order_day
    FROM order_headers
),
pairs_aw AS (
    SELECT h.order_id, h.partner_id, h.customer_id, h.branch_id, h.amount_paid, h.order_day,
           i.product_id, i.quantity, i.unit_price,
           CAST(i.unit_price AS DOUBLE) * CAST(i.quantity AS DOUBLE) AS amount_double
    FROM hdr_raw h JOIN order_items i ON h.order_id = i.order_id
     AND CAST(i.unit_price AS DOUBLE) * CAST(i.quantity AS DOUBLE) = CAST(h.amount_paid AS DOUBLE)
    WHERE h.order_id IN (SELECT order_id FROM order_headers GROUP BY order_id HAVING count(*) > 1)
),
untrack_aw AS (
    SELECT order_id FROM pairs_aw GROUP BY order_id
    HAVING count(DISTINCT amount_double) < count(DISTINCT product_id)
),
attributed_aw AS (
    SELECT h.order_id, h.partner_id, h.customer_id, h.branch_id, h.amount_paid, h.order_day,
           i.product_id, i.quantity, i.unit_price
    FROM hdr_raw h JOIN order_items i ON h.order_id = i.order_id
    UNION ALL
    SELECT order_id, partner_id, customer_id, branch_id, amount_paid, order_day, product_id, quantity, unit_price
    FROM pairs_aw WHERE order_id NOT IN (SELECT order_id FROM untrack_aw)
),
normalized_aw AS (
    SELECT a.product_id, a.order_id, a.partner_id, a.customer_id, a.branch_id, g.city_id, g.state_id,
           a.order_day, p.category_id, p.subcategory_id, a.amount_paid,
           CAST(round(a.amount_paid, 0) AS DOUBLE) AS order_value
    FROM attributed_aw a JOIN prod_chain p ON a.product_id = p.product_id
    JOIN geo_chain g ON a.branch_id = g.branch_id
    GROUP BY ALL
),
commission_aw AS (
    SELECT n.order_id, (n.order_value * 6) * 0.01 AS order_commission, n.partner_id, n.order_day
    FROM normalized_aw n JOIN categories c ON n.category_id = c.category_id
),
daily_aw AS (
    SELECT partner_id, order_day,
           CASE WHEN order_day IS NOT NULL
                THEN CAST(year(order_day) AS VARCHAR) || '-' || CAST(month(order_day) AS VARCHAR) END AS month_label,
           round(sum(order_commission), 2) AS gross,
           CAST(floor(sum(order_commission) / 10000) * 100 AS BIGINT) AS bonus,
           round(sum(order_commission), 2) - CAST(floor(sum(order_commission) / 10000) * 100 AS BIGINT) AS payable
    FROM commission_aw GROUP BY partner_id, order_day
)
