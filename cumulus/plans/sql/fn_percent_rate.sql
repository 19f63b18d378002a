SELECT country_region, date, 100 * (CAST(SUM(deaths) AS DOUBLE) / NULLIF(SUM(confirmed), 0)) AS drate
FROM case_reports WHERE country_region IS NOT NULL AND date IS NOT NULL
GROUP BY country_region, date
