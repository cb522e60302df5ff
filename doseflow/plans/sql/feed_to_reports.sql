-- with code_dimensions as wh_codigo
-- with dim_municipio as wh_municipio
-- with entity_paciente as wh_paciente
-- with entity_estabelecimento as wh_estabelecimento
-- with fact_aplicacao as wh_aplicacao
-- with dashboard_reports
SELECT * FROM dashboard_reports
