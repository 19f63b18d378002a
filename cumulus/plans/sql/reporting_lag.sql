WITH top AS (SELECT MAX(date) AS d FROM case_reports)
SELECT country_region, MAX(date) AS latest_date, top.d AS table_latest_date,
       CAST(date_diff('day', MAX(date), top.d) AS INTEGER) AS days_behind
FROM case_reports, top
WHERE country_region IS NOT NULL AND date IS NOT NULL
GROUP BY country_region, top.d
