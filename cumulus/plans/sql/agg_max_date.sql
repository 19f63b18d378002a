SELECT MAX(date) AS max_date FROM case_reports
