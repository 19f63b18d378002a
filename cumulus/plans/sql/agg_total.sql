SELECT CAST(SUM(confirmed) AS BIGINT) AS total_confirmed, CAST(SUM(deaths) AS BIGINT) AS total_dead FROM case_reports WHERE date = (SELECT MAX(date) FROM case_reports)
