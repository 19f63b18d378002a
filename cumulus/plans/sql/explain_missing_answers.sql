WITH calls AS (
  SELECT q.request_id, q.content_key, q.country, c.parameters,
         CASE WHEN regexp_full_match(q.start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') AND strftime(try_strptime(substr(q.start_date, 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(q.start_date, 1, 10) THEN TRY_CAST(substr(q.start_date, 1, 10) AS DATE) END AS day_part
  FROM content_requests q JOIN content_catalog c ON q.content_key = c.content_key
  WHERE list_contains(c.parameters, 'country') AND q.country IS NOT NULL
),
valid AS (SELECT *, list_contains(parameters, 'start_date') AS dated FROM calls WHERE NOT list_contains(parameters, 'start_date') OR day_part IS NOT NULL),
texts AS (
  SELECT country_region AS name, lower(trim(country_region, E' \t\n\r 　')) AS form, COUNT(*) AS n,
         MIN(date) AS first_report, MAX(date) AS last_report, COUNT(province_state) AS territories
  FROM case_reports WHERE country_region IS NOT NULL GROUP BY country_region
),
suggested AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY form ORDER BY n DESC, name) AS k FROM texts),
compared AS (
  SELECT t.name FROM texts t
  WHERE EXISTS (FROM case_reports r WHERE r.country_region = t.name AND r.date = CAST(t.last_report - INTERVAL 1 MONTH AS DATE))
    AND EXISTS (FROM case_reports r WHERE r.country_region = t.name AND r.date = CAST(t.last_report - INTERVAL 2 MONTH AS DATE))
),
explained AS (
  SELECT v.request_id, v.content_key, v.country, s.name AS suggestion,
         CASE
           WHEN s.name IS NULL THEN 'unknown_country'
           WHEN s.name <> v.country THEN 'misspelt_country'
           WHEN v.content_key = 'country_territories' THEN CASE WHEN s.territories = 0 THEN 'no_territory' END
           WHEN s.first_report IS NULL OR (v.dated AND s.first_report > v.day_part) THEN 'no_report'
           WHEN v.content_key IN ('country_evolution', 'country_closest_date_total') AND s.name NOT IN (SELECT name FROM compared) THEN 'no_comparison'
         END AS reason
  FROM valid v LEFT JOIN suggested s ON s.k = 1 AND s.form = lower(trim(v.country, E' \t\n\r 　'))
)
SELECT request_id, content_key, country, reason, suggestion FROM explained WHERE reason IS NOT NULL
