WITH daily AS (
  SELECT country_region, date, CAST(SUM(confirmed) AS BIGINT) AS c
  FROM case_reports WHERE country_region IS NOT NULL AND date IS NOT NULL
  GROUP BY country_region, date
),
increases AS (
  SELECT country_region, date, c - LAG(c) OVER (PARTITION BY country_region ORDER BY date) AS a
  FROM daily
),
paired AS (
  SELECT country_region, date, a, LAG(a) OVER (PARTITION BY country_region ORDER BY date) AS b FROM increases
)
SELECT country_region, date, CAST(a - b AS DOUBLE) / NULLIF(a + b, 0) AS contrast FROM paired
