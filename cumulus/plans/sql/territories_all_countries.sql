SELECT DISTINCT country_region, province_state AS territory FROM case_reports
WHERE country_region IS NOT NULL AND province_state IS NOT NULL
