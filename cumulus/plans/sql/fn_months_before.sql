SELECT DISTINCT date, CAST(date - INTERVAL 1 MONTH AS DATE) AS one_month_before,
       CAST(date - INTERVAL 2 MONTH AS DATE) AS two_months_before
FROM case_reports WHERE date IS NOT NULL
