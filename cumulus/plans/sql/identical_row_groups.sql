SELECT combined_key, date, loaded_at, confirmed, deaths, COUNT(*) AS copies
FROM case_reports
GROUP BY country_region, province_state, admin2, fips, combined_key, date, last_update, latitude, longitude, confirmed, deaths, recovered, active, loaded_at
HAVING COUNT(*) > 1
