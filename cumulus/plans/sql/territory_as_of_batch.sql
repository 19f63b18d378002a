WITH dated AS (
  SELECT request_id, content_key, country, CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') AND strftime(try_strptime(substr(start_date, 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(start_date, 1, 10) THEN TRY_CAST(substr(start_date, 1, 10) AS DATE) END AS d
  FROM content_requests
  WHERE country IS NOT NULL AND (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') AND strftime(try_strptime(substr(start_date, 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(start_date, 1, 10) THEN TRY_CAST(substr(start_date, 1, 10) AS DATE) END) IS NOT NULL
),
calls AS (SELECT * FROM dated WHERE content_key = 'country_closest_date_total_by_territory'),
found AS (
  SELECT q.request_id, q.country, MAX(r.date) AS a
  FROM calls q JOIN case_reports r ON r.country_region = q.country AND r.date <= q.d
  GROUP BY q.request_id, q.country
)
SELECT f.request_id, CAST(f.a AS VARCHAR) AS latest_date, r.province_state AS territory, CAST(SUM(confirmed) AS BIGINT) AS total_confirmed, CAST(SUM(deaths) AS BIGINT) AS total_dead, 100 * (CAST(SUM(deaths) AS DOUBLE) / NULLIF(SUM(confirmed), 0)) AS drate
FROM found f JOIN case_reports r ON r.country_region = f.country AND r.date = f.a
GROUP BY f.request_id, f.a, r.province_state
