SELECT 'order_headers' AS table_name, order_id, source_file, received_at,
       CASE WHEN partner_id IS NULL THEN 'missing_partner'
            WHEN customer_id IS NULL THEN 'missing_customer'
            WHEN amount_paid IS NULL THEN 'missing_amount'
            WHEN order_day IS NULL THEN 'bad_order_date'
            ELSE 'order_rejected' END AS reason
FROM hdr_latest WHERE order_id IN (SELECT order_id FROM bad_orders)
UNION ALL
SELECT 'order_items', order_id, source_file, received_at,
       CASE WHEN product_id IS NULL THEN 'missing_product'
            WHEN unit_price IS NULL THEN 'missing_price'
            WHEN quantity IS NULL OR quantity < 1 THEN 'bad_quantity'
            ELSE 'order_rejected' END
FROM itm_latest WHERE order_id IN (SELECT order_id FROM bad_orders)
UNION ALL
SELECT 'order_items', order_id, source_file, received_at, 'no_header'
FROM (SELECT DISTINCT i.* FROM order_items i
      WHERE i.order_id NOT IN (SELECT order_id FROM order_headers)
        AND i.received_at = (SELECT max(received_at) FROM order_items j WHERE j.order_id = i.order_id))
