SELECT r.partner_id, r.month, r.payable, p.payable AS previous_payable,
       CAST(r.payable - p.payable AS DECIMAL(18,2)) AS change,
       CASE WHEN p.payable <> 0 THEN CAST(r.payable - p.payable AS DOUBLE) / CAST(p.payable AS DOUBLE) END AS change_ratio
FROM report r LEFT JOIN report p ON r.partner_id = p.partner_id
 AND strftime(CAST(p.month || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') = r.month
