WITH days AS (
  SELECT DISTINCT CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS request_day FROM content_requests WHERE content_key = 'countries'
)
SELECT DISTINCT d.request_day, r.country_region
FROM days d JOIN case_reports r ON r.date >= make_date(year(d.request_day), 1, 1)
