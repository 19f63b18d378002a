WITH rows AS (SELECT * FROM case_reports WHERE country_region = ${country} AND date IS NOT NULL),
latest AS (SELECT MAX(date) AS l FROM rows)
SELECT CAST(latest.l AS VARCHAR) AS latest_date, CAST(SUM(confirmed) AS BIGINT) AS total_confirmed, CAST(SUM(deaths) AS BIGINT) AS total_dead
FROM rows JOIN latest ON rows.date = latest.l
GROUP BY latest.l
