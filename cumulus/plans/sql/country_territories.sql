SELECT DISTINCT province_state AS territory FROM case_reports
WHERE country_region = ${country} AND province_state IS NOT NULL
