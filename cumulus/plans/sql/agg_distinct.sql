SELECT DISTINCT province_state AS territory FROM case_reports
