WITH dated AS (
  SELECT request_id, content_key, country, CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') AND strftime(try_strptime(substr(start_date, 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(start_date, 1, 10) THEN TRY_CAST(substr(start_date, 1, 10) AS DATE) END AS d
  FROM content_requests
  WHERE country IS NOT NULL AND (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') AND strftime(try_strptime(substr(start_date, 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(start_date, 1, 10) THEN TRY_CAST(substr(start_date, 1, 10) AS DATE) END) IS NOT NULL
),
pairs AS (SELECT DISTINCT country, d FROM dated),
found AS (
  SELECT p.country, p.d, MAX(r.date) AS a
  FROM pairs p JOIN case_reports r ON r.country_region = p.country AND r.date <= p.d
  GROUP BY p.country, p.d
)
SELECT f.country, f.d AS as_of, r.province_state, r.combined_key, r.date, r.confirmed, r.deaths
FROM found f JOIN case_reports r ON r.country_region = f.country AND r.date = f.a
