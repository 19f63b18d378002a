SELECT combined_key, country_region, province_state, date, confirmed, deaths, loaded_at,
       CASE WHEN country_region IS NULL THEN 'no_country'
            WHEN date IS NULL THEN 'no_date'
            ELSE 'negative_count' END AS reason
FROM case_reports
WHERE country_region IS NULL OR date IS NULL OR confirmed < 0 OR deaths < 0
