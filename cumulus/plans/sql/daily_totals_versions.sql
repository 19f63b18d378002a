WITH rows_known AS (
  SELECT country_region, date, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_day, confirmed, deaths
  FROM case_reports WHERE country_region IS NOT NULL AND date IS NOT NULL
),
load_days AS (SELECT DISTINCT country_region, date, load_day FROM rows_known),
known AS (
  SELECT v.country_region, v.date, v.load_day, CAST(SUM(r.confirmed) AS BIGINT) AS c, CAST(SUM(r.deaths) AS BIGINT) AS d
  FROM load_days v JOIN rows_known r ON r.country_region = v.country_region AND r.date = v.date AND r.load_day <= v.load_day
  GROUP BY v.country_region, v.date, v.load_day
),
compared AS (
  SELECT *, ROW_NUMBER() OVER w AS k, LAG(c) OVER w AS c_before, LAG(d) OVER w AS d_before
  FROM known WINDOW w AS (PARTITION BY country_region, date ORDER BY load_day)
)
SELECT country_region, date, load_day AS valid_from,
       LEAD(load_day) OVER (PARTITION BY country_region, date ORDER BY load_day) AS valid_to,
       c AS total_confirmed, d AS total_dead
FROM compared WHERE k = 1 OR c IS DISTINCT FROM c_before OR d IS DISTINCT FROM d_before
