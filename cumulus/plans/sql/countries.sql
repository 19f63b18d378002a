SELECT DISTINCT country_region FROM case_reports
WHERE date >= make_date(year(${today}), 1, 1)
ORDER BY country_region ASC NULLS FIRST
