WITH pairs AS (
  SELECT combined_key, date, confirmed, deaths, MIN(loaded_at) AS f, MAX(loaded_at) AS l
  FROM case_reports WHERE date IS NOT NULL
  GROUP BY combined_key, date, confirmed, deaths
)
SELECT combined_key, date, COUNT(*) AS versions, MIN(f) AS first_loaded_at, MAX(l) AS last_loaded_at
FROM pairs GROUP BY combined_key, date HAVING COUNT(*) >= 2
