SELECT country_region, MAX(date) AS latest_date, CAST(year(${today}) - year(MAX(date)) AS INTEGER) AS years_behind
FROM case_reports WHERE country_region IS NOT NULL GROUP BY country_region
