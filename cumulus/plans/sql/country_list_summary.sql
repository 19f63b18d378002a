WITH items AS (SELECT DISTINCT unnest(${country_list}) AS country),
latest AS (
  SELECT country_region, MAX(date) AS l FROM case_reports
  WHERE country_region IN (SELECT country FROM items) AND date IS NOT NULL GROUP BY country_region
)
SELECT CAST(latest.l AS VARCHAR) AS latest, r.country_region AS country, CAST(SUM(confirmed) AS BIGINT) AS total_confirmed, CAST(SUM(deaths) AS BIGINT) AS total_dead
FROM case_reports r JOIN latest ON r.country_region = latest.country_region AND r.date = latest.l
GROUP BY r.country_region, latest.l
