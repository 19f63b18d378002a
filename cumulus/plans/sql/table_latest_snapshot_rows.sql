SELECT country_region, province_state, combined_key, date, confirmed, deaths
FROM case_reports WHERE date = (SELECT MAX(date) FROM case_reports)
