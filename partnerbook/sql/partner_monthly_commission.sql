SELECT partner_id, month, gross, bonus, payable FROM report
