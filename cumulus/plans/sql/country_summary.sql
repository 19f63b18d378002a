WITH rows AS (SELECT * FROM case_reports WHERE country_region = ${country} AND date IS NOT NULL),
latest AS (SELECT MAX(date) AS l FROM rows)
SELECT country_region, CAST(latest.l AS VARCHAR) AS latest, CAST(SUM(confirmed) AS BIGINT) AS total_confirmed, CAST(SUM(deaths) AS BIGINT) AS total_dead, 100 * (CAST(SUM(deaths) AS DOUBLE) / NULLIF(SUM(confirmed), 0)) AS drate
FROM rows JOIN latest ON rows.date = latest.l
GROUP BY country_region, latest.l
