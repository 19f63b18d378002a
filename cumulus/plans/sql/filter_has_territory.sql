SELECT country_region, province_state, date, confirmed, deaths FROM case_reports WHERE province_state IS NOT NULL
