-- with fact_aplicacao as wh_aplicacao
-- with entity_paciente as wh_paciente
-- with doses_by_age_band
SELECT * FROM doses_by_age_band
