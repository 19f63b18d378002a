WITH dated AS (
  SELECT request_id, content_key, country, CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') AND strftime(try_strptime(substr(start_date, 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(start_date, 1, 10) THEN TRY_CAST(substr(start_date, 1, 10) AS DATE) END AS d
  FROM content_requests
  WHERE country IS NOT NULL AND (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') AND strftime(try_strptime(substr(start_date, 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(start_date, 1, 10) THEN TRY_CAST(substr(start_date, 1, 10) AS DATE) END) IS NOT NULL
),
daily AS (
  SELECT country_region, date, CAST(SUM(confirmed) AS BIGINT) AS c, CAST(SUM(deaths) AS BIGINT) AS d, COUNT(*) AS n
  FROM case_reports
  WHERE country_region IS NOT NULL AND date IS NOT NULL 
  GROUP BY country_region, date
),
calls AS (SELECT * FROM dated WHERE content_key = 'country_closest_date_total'),
found AS (
  SELECT q.request_id, q.country, MAX(x.date) FILTER (WHERE x.date <= q.d) AS a, MAX(x.date) AS l
  FROM calls q JOIN daily x ON x.country_region = q.country
  GROUP BY q.request_id, q.country
),
anchors AS (
  SELECT request_id, 'latest' AS baseline, country AS country_region, a AS t,
         CAST(l - INTERVAL 1 MONTH AS DATE) AS m1, CAST(l - INTERVAL 2 MONTH AS DATE) AS m2
  FROM found WHERE a IS NOT NULL
  UNION ALL
  SELECT request_id, 'as_of', country, a, CAST(a - INTERVAL 1 MONTH AS DATE), CAST(a - INTERVAL 2 MONTH AS DATE)
  FROM found WHERE a IS NOT NULL
)
SELECT a.request_id, a.baseline, a.country_region, CAST(a.t AS VARCHAR) AS latest_date,
       t0.c AS total_confirmed, t0.d AS total_dead,
       100 * (CAST(t0.d AS DOUBLE) / NULLIF(t0.c, 0)) AS drate,
       t0.c - t1.c AS inc_m_confirmed, t0.d - t1.d AS inc_m_dead,
       CAST((t0.c - t1.c) - (t1.c - t2.c) AS DOUBLE) / NULLIF((t0.c - t1.c) + (t1.c - t2.c), 0) AS rate_inc_c_m2,
       CAST((t0.d - t1.d) - (t1.d - t2.d) AS DOUBLE) / NULLIF((t0.d - t1.d) + (t1.d - t2.d), 0) AS rate_inc_d_m2
FROM anchors a
JOIN daily t0 ON t0.country_region = a.country_region AND t0.date = a.t
JOIN daily t1 ON t1.country_region = a.country_region AND t1.date = a.m1
JOIN daily t2 ON t2.country_region = a.country_region AND t2.date = a.m2
