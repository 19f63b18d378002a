WITH t AS (
  SELECT country_region, province_state, MAX(date) AS territory_latest FROM case_reports
  WHERE country_region IS NOT NULL AND province_state IS NOT NULL AND date IS NOT NULL
  GROUP BY country_region, province_state
),
c AS (
  SELECT country_region, MAX(date) AS country_latest FROM case_reports
  WHERE country_region IS NOT NULL AND date IS NOT NULL GROUP BY country_region
)
SELECT t.country_region, t.province_state AS territory, t.territory_latest, c.country_latest
FROM t JOIN c ON t.country_region = c.country_region
WHERE t.territory_latest < c.country_latest
