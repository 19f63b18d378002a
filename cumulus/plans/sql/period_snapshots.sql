WITH daily AS (
  SELECT country_region, date, CAST(SUM(confirmed) AS BIGINT) AS c, CAST(SUM(deaths) AS BIGINT) AS d, COUNT(*) AS n
  FROM case_reports
  WHERE country_region IS NOT NULL AND date IS NOT NULL 
  GROUP BY country_region, date
),
anchors AS (
  SELECT country_region, MAX(date) AS t,
         CAST(MAX(date) - INTERVAL 1 MONTH AS DATE) AS m1,
         CAST(MAX(date) - INTERVAL 2 MONTH AS DATE) AS m2
  FROM daily GROUP BY country_region
)
SELECT a.country_region, CAST(a.t AS VARCHAR) AS latest_date, CAST(a.m1 AS VARCHAR) AS m1_date, CAST(a.m2 AS VARCHAR) AS m2_date,
       t0.c AS confirmed_0, t0.d AS dead_0, t1.c AS confirmed_1, t1.d AS dead_1, t2.c AS confirmed_2, t2.d AS dead_2,
       t1.date IS NOT NULL AS has_m1, t2.date IS NOT NULL AS has_m2
FROM anchors a
JOIN daily t0 ON t0.country_region = a.country_region AND t0.date = a.t
LEFT JOIN daily t1 ON t1.country_region = a.country_region AND t1.date = a.m1
LEFT JOIN daily t2 ON t2.country_region = a.country_region AND t2.date = a.m2
