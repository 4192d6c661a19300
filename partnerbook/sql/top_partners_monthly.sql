SELECT month, rank, partner_id, payable FROM (
    SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY payable DESC, partner_id) AS INTEGER) AS rank,
           partner_id, payable
    FROM report) WHERE rank <= 10
