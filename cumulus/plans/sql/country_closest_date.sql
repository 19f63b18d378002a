SELECT CAST(MAX(date) AS VARCHAR) AS closest_available_date FROM case_reports
WHERE country_region = ${country} AND date <= ${start_date}
