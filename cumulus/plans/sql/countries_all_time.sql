SELECT DISTINCT country_region FROM case_reports ORDER BY country_region ASC NULLS FIRST
