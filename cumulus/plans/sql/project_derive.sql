SELECT country_region, province_state AS territory, CAST(date AS VARCHAR) AS report_date, confirmed, deaths,
       100 * (CAST(deaths AS DOUBLE) / NULLIF(confirmed, 0)) AS drate
FROM case_reports
