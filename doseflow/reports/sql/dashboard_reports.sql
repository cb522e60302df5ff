-- with doses_by_age_band
-- with doses_by_age_band_city
-- with doses_by_weekday
-- with doses_by_weekday_city
-- with top_municipalities
-- with top_anatomical_sites
SELECT report,
       (row_number() OVER (PARTITION BY report ORDER BY total DESC, label NULLS LAST))::INT AS pos,
       label, total
FROM (
    SELECT 'doses_by_age_band', * FROM doses_by_age_band
    UNION ALL SELECT 'doses_by_age_band_city', * FROM doses_by_age_band_city
    UNION ALL SELECT 'doses_by_weekday', * FROM doses_by_weekday
    UNION ALL SELECT 'doses_by_weekday_city', * FROM doses_by_weekday_city
    UNION ALL SELECT 'top_municipalities', * FROM top_municipalities
    UNION ALL SELECT 'top_anatomical_sites', * FROM top_anatomical_sites
) charts(report, label, total)
