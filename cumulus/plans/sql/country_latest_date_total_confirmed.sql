WITH rows AS (SELECT date, confirmed FROM case_reports WHERE country_region = ${country} AND date IS NOT NULL),
latest AS (SELECT MAX(date) AS l FROM rows)
SELECT CAST(latest.l AS VARCHAR) AS latest,
       (SELECT CAST(SUM(confirmed) AS BIGINT) FROM rows WHERE rows.date = latest.l) AS total_confirmed
FROM latest
