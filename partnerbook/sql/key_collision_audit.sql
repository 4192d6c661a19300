SELECT order_key, count(*) AS triples FROM (
    SELECT DISTINCT CAST(order_id AS VARCHAR) || CAST(product_id AS VARCHAR) || CAST(partner_id AS VARCHAR) AS order_key,
           order_id, product_id, partner_id
    FROM normalized_aw
) GROUP BY order_key HAVING count(*) > 1
