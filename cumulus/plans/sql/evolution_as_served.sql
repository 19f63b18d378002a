WITH calls AS (
  SELECT request_id, country, requested_at, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day
  FROM content_requests WHERE content_key = 'country_evolution' AND country IS NOT NULL
),
answers AS (SELECT country, day, MIN(requested_at) AS computed_at FROM calls GROUP BY country, day),
daily AS (
  SELECT a.country, a.day, r.date, CAST(SUM(r.confirmed) AS BIGINT) AS c, CAST(SUM(r.deaths) AS BIGINT) AS d
  FROM answers a JOIN case_reports r ON r.country_region = a.country AND r.loaded_at <= a.computed_at
  WHERE r.date IS NOT NULL
  GROUP BY a.country, a.day, r.date
),
anchors AS (
  SELECT country, day, MAX(date) AS t, CAST(MAX(date) - INTERVAL 1 MONTH AS DATE) AS m1, CAST(MAX(date) - INTERVAL 2 MONTH AS DATE) AS m2
  FROM daily GROUP BY country, day
)
SELECT q.request_id, s.computed_at, q.country AS country_region, CAST(a.t AS VARCHAR) AS latest_date,
       t0.c AS total_confirmed, t0.d AS total_dead,
       100 * (CAST(t0.d AS DOUBLE) / NULLIF(t0.c, 0)) AS drate,
       t0.c - t1.c AS inc_m_confirmed, t0.d - t1.d AS inc_m_dead,
       CAST((t0.c - t1.c) - (t1.c - t2.c) AS DOUBLE) / NULLIF((t0.c - t1.c) + (t1.c - t2.c), 0) AS rate_inc_c_m2,
       CAST((t0.d - t1.d) - (t1.d - t2.d) AS DOUBLE) / NULLIF((t0.d - t1.d) + (t1.d - t2.d), 0) AS rate_inc_d_m2
FROM calls q
JOIN answers s ON s.country = q.country AND s.day = q.day
JOIN anchors a ON a.country = q.country AND a.day = q.day
JOIN daily t0 ON t0.country = a.country AND t0.day = a.day AND t0.date = a.t
JOIN daily t1 ON t1.country = a.country AND t1.day = a.day AND t1.date = a.m1
JOIN daily t2 ON t2.country = a.country AND t2.day = a.day AND t2.date = a.m2
