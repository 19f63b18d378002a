WITH latest AS (
  SELECT country_region, MAX(date) AS l FROM case_reports
  WHERE country_region IS NOT NULL AND date IS NOT NULL GROUP BY country_region
)
SELECT r.country_region, r.province_state, r.combined_key, r.date, r.confirmed, r.deaths
FROM case_reports r JOIN latest ON r.country_region = latest.country_region AND r.date = latest.l
