SELECT CAST(MAX(date) AS VARCHAR) AS latest_date FROM case_reports WHERE country_region = ${country}
