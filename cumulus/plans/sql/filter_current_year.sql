SELECT country_region, province_state, date, confirmed, deaths FROM case_reports WHERE date >= make_date(year(${today}), 1, 1)
