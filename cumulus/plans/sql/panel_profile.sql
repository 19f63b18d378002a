SELECT COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE country_region IS NULL) AS null_country,
       COUNT(*) FILTER (WHERE province_state IS NULL) AS null_territory,
       COUNT(*) FILTER (WHERE date IS NULL) AS null_date,
       COUNT(*) FILTER (WHERE confirmed IS NULL) AS null_confirmed,
       COUNT(*) FILTER (WHERE deaths IS NULL) AS null_deaths,
       COUNT(DISTINCT country_region) AS countries,
       MIN(date) AS min_date, MAX(date) AS max_date,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT country_region, province_state, admin2, fips, combined_key, date, last_update, latitude, longitude, confirmed, deaths, recovered, active, loaded_at FROM case_reports)) AS repeated_rows
FROM case_reports
