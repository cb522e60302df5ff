-- with extracted_feed as dose_feed
-- with fact_aplicacao
-- with entity_paciente
-- with entity_estabelecimento
SELECT dose.id, data_aplicacao, paciente_fk, estabelecimento_fk, sexo, facility.municipio_fk
FROM fact_aplicacao dose
LEFT JOIN entity_paciente patient ON patient.id = paciente_fk
LEFT JOIN entity_estabelecimento facility ON facility.id = estabelecimento_fk
