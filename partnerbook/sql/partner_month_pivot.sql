SELECT partner_id, CAST(substr(month, 1, 4) AS INTEGER) AS year,
       CAST(max(payable) FILTER (WHERE substr(month, 6, 2) = '01') AS DECIMAL(18,2)) AS m01,
       CAST(max(payable) FILTER (WHERE substr(month, 6, 2) = '02') AS DECIMAL(18,2)) AS m02,
       CAST(max(payable) FILTER (WHERE substr(month, 6, 2) = '03') AS DECIMAL(18,2)) AS m03,
       CAST(max(payable) FILTER (WHERE substr(month, 6, 2) = '04') AS DECIMAL(18,2)) AS m04,
       CAST(max(payable) FILTER (WHERE substr(month, 6, 2) = '05') AS DECIMAL(18,2)) AS m05,
       CAST(max(payable) FILTER (WHERE substr(month, 6, 2) = '06') AS DECIMAL(18,2)) AS m06,
       CAST(max(payable) FILTER (WHERE substr(month, 6, 2) = '07') AS DECIMAL(18,2)) AS m07,
       CAST(max(payable) FILTER (WHERE substr(month, 6, 2) = '08') AS DECIMAL(18,2)) AS m08,
       CAST(max(payable) FILTER (WHERE substr(month, 6, 2) = '09') AS DECIMAL(18,2)) AS m09,
       CAST(max(payable) FILTER (WHERE substr(month, 6, 2) = '10') AS DECIMAL(18,2)) AS m10,
       CAST(max(payable) FILTER (WHERE substr(month, 6, 2) = '11') AS DECIMAL(18,2)) AS m11,
       CAST(max(payable) FILTER (WHERE substr(month, 6, 2) = '12') AS DECIMAL(18,2)) AS m12,
       CAST(sum(payable) AS DECIMAL(38,2)) AS year_total
FROM report GROUP BY 1, 2
