SELECT country_region, MAX(date) AS max_date FROM case_reports GROUP BY country_region
