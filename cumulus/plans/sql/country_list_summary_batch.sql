WITH items AS (
  SELECT DISTINCT request_id, unnest(country_list) AS country FROM content_requests
  WHERE content_key = 'country_list_summary' AND country_list IS NOT NULL
),
latest AS (
  SELECT country_region, MAX(date) AS l FROM case_reports
  WHERE country_region IS NOT NULL AND date IS NOT NULL GROUP BY country_region
),
totals AS (
  SELECT r.country_region, CAST(latest.l AS VARCHAR) AS latest, CAST(SUM(confirmed) AS BIGINT) AS total_confirmed, CAST(SUM(deaths) AS BIGINT) AS total_dead
  FROM case_reports r JOIN latest ON r.country_region = latest.country_region AND r.date = latest.l
  GROUP BY r.country_region, latest.l
)
SELECT i.request_id, t.latest, i.country, t.total_confirmed, t.total_dead
FROM items i JOIN totals t ON t.country_region = i.country
