WITH attempts AS (
  SELECT DISTINCT run_id, content_key, country, list_sort(list_distinct(country_list)) AS country_list, start_date,
         started_at, outcome, version
  FROM refresh_runs
),
served AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY content_key, country, country_list, start_date ORDER BY started_at DESC, run_id DESC) AS k
  FROM attempts WHERE outcome = 'succeeded'
)
SELECT s.content_key, s.country, s.country_list, s.start_date, s.version AS served_version, s.started_at AS computed_at, COUNT(*) AS new_reports
FROM served s JOIN case_reports r ON r.loaded_at > s.started_at
WHERE s.k = 1 AND (s.country IS NULL OR s.country = r.country_region)
  AND (s.country_list IS NULL OR COALESCE(list_contains(s.country_list, r.country_region), FALSE))
GROUP BY ALL
