WITH daily AS (
  SELECT country_region, date, CAST(SUM(confirmed) AS BIGINT) AS c, CAST(SUM(deaths) AS BIGINT) AS d, COUNT(*) AS n
  FROM case_reports
  WHERE country_region IS NOT NULL AND date IS NOT NULL AND country_region = ${country}
  GROUP BY country_region, date
),
anchors AS (
  SELECT country_region, MAX(date) FILTER (WHERE date <= ${start_date}) AS t,
         CAST(MAX(date) - INTERVAL 1 MONTH AS DATE) AS m1,
         CAST(MAX(date) - INTERVAL 2 MONTH AS DATE) AS m2
  FROM daily GROUP BY country_region
)
SELECT a.country_region, CAST(a.t AS VARCHAR) AS latest_date,
       t0.c AS total_confirmed, t0.d AS total_dead,
       100 * (CAST(t0.d AS DOUBLE) / NULLIF(t0.c, 0)) AS drate,
       t0.c - t1.c AS inc_m_confirmed, t0.d - t1.d AS inc_m_dead,
       CAST((t0.c - t1.c) - (t1.c - t2.c) AS DOUBLE) / NULLIF((t0.c - t1.c) + (t1.c - t2.c), 0) AS rate_inc_c_m2,
       CAST((t0.d - t1.d) - (t1.d - t2.d) AS DOUBLE) / NULLIF((t0.d - t1.d) + (t1.d - t2.d), 0) AS rate_inc_d_m2
FROM anchors a
JOIN daily t0 ON t0.country_region = a.country_region AND t0.date = a.t
JOIN daily t1 ON t1.country_region = a.country_region AND t1.date = a.m1
JOIN daily t2 ON t2.country_region = a.country_region AND t2.date = a.m2
