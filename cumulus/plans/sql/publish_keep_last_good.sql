WITH attempts AS (
  SELECT DISTINCT run_id, content_key, country, list_sort(list_distinct(country_list)) AS country_list, start_date,
         run_date, started_at, outcome, version
  FROM refresh_runs
),
top AS (SELECT MAX(run_date) AS d FROM attempts),
datasets AS (SELECT DISTINCT content_key, country, country_list, start_date FROM attempts, top WHERE run_date <= top.d),
served AS (
  SELECT content_key, country, country_list, start_date, version, run_date,
         ROW_NUMBER() OVER (PARTITION BY content_key, country, country_list, start_date ORDER BY started_at DESC, run_id DESC) AS k
  FROM attempts, top WHERE outcome = 'succeeded' AND run_date <= top.d
)
SELECT ds.content_key, ds.country, ds.country_list, ds.start_date, s.version AS served_version, s.run_date AS served_run_date,
       COALESCE(s.run_date = top.d, false) AS fresh
FROM datasets ds CROSS JOIN top
LEFT JOIN served s ON s.k = 1 AND s.content_key = ds.content_key
  AND s.country IS NOT DISTINCT FROM ds.country AND s.country_list IS NOT DISTINCT FROM ds.country_list
  AND s.start_date IS NOT DISTINCT FROM ds.start_date
