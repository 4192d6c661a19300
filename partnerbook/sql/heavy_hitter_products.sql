SELECT product_id, count(*) / (SELECT count(*) FROM cur_i) AS share
FROM cur_i GROUP BY product_id
HAVING count(*) / (SELECT count(*) FROM cur_i) >= 0.01
