WITH attempts AS (
  SELECT DISTINCT run_id, content_key, country, list_sort(list_distinct(country_list)) AS country_list, start_date,
         run_date, started_at, outcome, version
  FROM refresh_runs
)
SELECT run_date, content_key, country, country_list, start_date,
       COUNT(DISTINCT run_id) AS attempts, MAX(started_at) AS last_started_at
FROM attempts
GROUP BY run_date, content_key, country, country_list, start_date
HAVING COUNT(*) FILTER (WHERE outcome = 'succeeded') = 0
   AND COUNT(*) FILTER (WHERE outcome IS NULL OR outcome = 'failed') > 0
