WITH texts AS (
  SELECT country_region AS variant, lower(regexp_replace(country_region, '^\s+|\s+$', '', 'g')) AS normal_form, COUNT(*) AS rows
  FROM case_reports WHERE country_region IS NOT NULL GROUP BY country_region
),
groups AS (SELECT normal_form, COUNT(*) AS texts FROM texts GROUP BY normal_form),
canon AS (
  SELECT normal_form, variant AS canonical FROM (
    SELECT normal_form, variant, ROW_NUMBER() OVER (PARTITION BY normal_form ORDER BY rows DESC, variant ASC) AS k FROM texts
  ) WHERE k = 1
)
SELECT t.variant, t.normal_form, t.rows, c.canonical
FROM texts t JOIN groups g ON g.normal_form = t.normal_form JOIN canon c ON c.normal_form = t.normal_form
WHERE g.texts >= 2
