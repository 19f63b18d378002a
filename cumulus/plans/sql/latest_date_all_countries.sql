SELECT country_region, CAST(MAX(date) AS VARCHAR) AS latest_date FROM case_reports
WHERE country_region IS NOT NULL AND date IS NOT NULL GROUP BY country_region
