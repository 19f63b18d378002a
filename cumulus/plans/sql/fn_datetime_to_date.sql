SELECT request_id, start_date, CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') AND strftime(try_strptime(substr(start_date, 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(start_date, 1, 10) THEN TRY_CAST(substr(start_date, 1, 10) AS DATE) END AS start_day FROM content_requests
