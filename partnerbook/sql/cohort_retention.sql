SELECT partner_id, strftime(cohort, '%Y-%m') AS cohort_month,
       CAST(datediff('month', cohort, m) AS INTEGER) AS month_offset,
       count(DISTINCT customer_id) AS active_customers, min(cohort_size) AS cohort_size,
       count(DISTINCT customer_id) / min(cohort_size) AS retention
FROM (
    SELECT partner_id, customer_id, m, cohort,
           count(DISTINCT customer_id) OVER (PARTITION BY partner_id, cohort) AS cohort_size
    FROM (SELECT DISTINCT partner_id, customer_id, date_trunc('month', order_day) AS m,
                 min(date_trunc('month', order_day)) OVER (PARTITION BY partner_id, customer_id) AS cohort
          FROM cur_h)
) GROUP BY 1, 2, 3
