WITH per_day AS (
  SELECT date, country_region, CAST(SUM(confirmed) AS BIGINT) AS total_confirmed, CAST(SUM(deaths) AS BIGINT) AS total_dead
  FROM case_reports WHERE date IS NOT NULL GROUP BY date, country_region
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY date ORDER BY total_confirmed DESC NULLS LAST, total_dead DESC NULLS LAST, country_region ASC NULLS FIRST) AS position
  FROM per_day
)
SELECT date, CAST(position AS INTEGER) AS position, country_region, total_confirmed, total_dead,
       100 * (CAST(total_dead AS DOUBLE) / NULLIF(total_confirmed, 0)) AS drate
FROM ranked WHERE position <= 5
