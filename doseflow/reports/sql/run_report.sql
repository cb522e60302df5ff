-- with doses_by_age_band
SELECT * FROM doses_by_age_band
