WITH dated AS (
  SELECT request_id, content_key, country, CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') AND strftime(try_strptime(substr(start_date, 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(start_date, 1, 10) THEN TRY_CAST(substr(start_date, 1, 10) AS DATE) END AS d
  FROM content_requests
  WHERE country IS NOT NULL AND (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') AND strftime(try_strptime(substr(start_date, 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(start_date, 1, 10) THEN TRY_CAST(substr(start_date, 1, 10) AS DATE) END) IS NOT NULL
),
found AS (
  SELECT q.request_id, MAX(r.date) AS a
  FROM dated q LEFT JOIN case_reports r ON r.country_region = q.country AND r.date <= q.d
  GROUP BY q.request_id
)
SELECT q.request_id, q.country, q.d AS start_date, CAST(f.a AS VARCHAR) AS closest_available_date
FROM dated q JOIN found f ON f.request_id = q.request_id
