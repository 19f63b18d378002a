WITH top AS (SELECT MAX(date) AS d FROM case_reports),
totals AS (
  SELECT country_region, CAST(MAX(date) AS VARCHAR) AS latest, CAST(SUM(confirmed) AS BIGINT) AS total_confirmed, CAST(SUM(deaths) AS BIGINT) AS total_dead
  FROM case_reports JOIN top ON case_reports.date = top.d
  GROUP BY country_region
)
SELECT country_region, latest, total_confirmed, total_dead,
       100 * (CAST(total_dead AS DOUBLE) / NULLIF(total_confirmed, 0)) AS drate
FROM totals
ORDER BY total_confirmed DESC NULLS LAST, total_dead DESC NULLS LAST, country_region ASC NULLS FIRST
LIMIT ${n}
