SELECT country_region, date, CAST(SUM(confirmed) AS BIGINT) AS total_confirmed, CAST(SUM(deaths) AS BIGINT) AS total_dead, COUNT(*) AS reports
FROM case_reports WHERE country_region IS NOT NULL AND date IS NOT NULL
GROUP BY country_region, date
