WITH checked AS (
  SELECT q.*, c.parameters,
         CAST(q.requested_at AT TIME ZONE 'UTC' AS DATE) AS request_day,
         CASE WHEN regexp_full_match(q.start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') AND strftime(try_strptime(substr(q.start_date, 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(q.start_date, 1, 10) THEN TRY_CAST(substr(q.start_date, 1, 10) AS DATE) END AS day_part,
         CASE
           WHEN c.content_key IS NULL THEN 'unknown_key'
           WHEN (list_contains(c.parameters, 'country') AND q.country IS NULL)
             OR (list_contains(c.parameters, 'country_list') AND q.country_list IS NULL)
             OR (list_contains(c.parameters, 'start_date') AND q.start_date IS NULL) THEN 'missing_parameter'
           WHEN list_contains(c.parameters, 'start_date') AND (CASE WHEN regexp_full_match(q.start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') AND strftime(try_strptime(substr(q.start_date, 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(q.start_date, 1, 10) THEN TRY_CAST(substr(q.start_date, 1, 10) AS DATE) END) IS NULL THEN 'bad_date'
           ELSE 'ok'
         END AS status
  FROM content_requests q LEFT JOIN content_catalog c ON q.content_key = c.content_key
),
valid AS (
  SELECT *,
         CASE WHEN list_contains(parameters, 'country') THEN country END AS k_country,
         CASE WHEN list_contains(parameters, 'country_list') THEN list_sort(list_distinct(country_list)) END AS k_list,
         CASE WHEN list_contains(parameters, 'start_date') THEN day_part END AS k_date
  FROM checked WHERE status = 'ok'
),
ranked AS (
  SELECT request_day,
         ROW_NUMBER() OVER (PARTITION BY content_key, k_country, k_list, k_date, request_day ORDER BY requested_at, request_id) AS k
  FROM valid
),
valid_days AS (SELECT request_day, COUNT(*) AS calls, COUNT(*) FILTER (WHERE k = 1) AS misses FROM ranked GROUP BY request_day),
rejected AS (SELECT request_day, COUNT(*) AS rejected FROM checked WHERE status <> 'ok' GROUP BY request_day)
SELECT v.request_day, v.calls, v.misses, COALESCE(r.rejected, 0) AS rejected
FROM valid_days v LEFT JOIN rejected r ON r.request_day = v.request_day
