SELECT partner_id, month,
       CAST(sum(gross) OVER w AS DECIMAL(38,2)) AS ytd_gross,
       CAST(sum(bonus) OVER w AS BIGINT) AS ytd_bonus,
       CAST(sum(payable) OVER w AS DECIMAL(38,2)) AS ytd_payable
FROM report
WINDOW w AS (PARTITION BY partner_id, substr(month, 1, 4) ORDER BY month
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
