WITH latest AS (
  SELECT country_region, MAX(date) AS l FROM case_reports
  WHERE country_region IS NOT NULL AND date IS NOT NULL GROUP BY country_region
)
SELECT r.country_region, CAST(latest.l AS VARCHAR) AS latest, CAST(SUM(confirmed) AS BIGINT) AS total_confirmed, CAST(SUM(deaths) AS BIGINT) AS total_dead, 100 * (CAST(SUM(deaths) AS DOUBLE) / NULLIF(SUM(confirmed), 0)) AS drate
FROM case_reports r JOIN latest ON r.country_region = latest.country_region AND r.date = latest.l
GROUP BY r.country_region, latest.l
