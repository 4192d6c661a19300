SELECT partner_id, month, gross, bonus, payable FROM report ORDER BY month, partner_id LIMIT 20
