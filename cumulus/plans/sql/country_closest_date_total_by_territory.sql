WITH rows AS (SELECT * FROM case_reports WHERE country_region = ${country} AND date <= ${start_date}),
as_of_day AS (SELECT MAX(date) AS a FROM rows)
SELECT CAST(as_of_day.a AS VARCHAR) AS latest_date, province_state AS territory, CAST(SUM(confirmed) AS BIGINT) AS total_confirmed, CAST(SUM(deaths) AS BIGINT) AS total_dead, 100 * (CAST(SUM(deaths) AS DOUBLE) / NULLIF(SUM(confirmed), 0)) AS drate
FROM rows JOIN as_of_day ON rows.date = as_of_day.a
GROUP BY as_of_day.a, province_state
ORDER BY latest_date DESC, territory ASC NULLS FIRST
