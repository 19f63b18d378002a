SELECT country_region, province_state AS territory, date, CAST(SUM(confirmed) AS BIGINT) AS total_confirmed, CAST(SUM(deaths) AS BIGINT) AS total_dead
FROM case_reports WHERE country_region = ${country} AND date IS NOT NULL
GROUP BY country_region, province_state, date
ORDER BY date DESC, territory ASC NULLS FIRST
