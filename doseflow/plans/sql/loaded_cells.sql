-- with code_dimensions as wh_codigo
-- with dim_uf as wh_uf
-- with dim_municipio as wh_municipio
-- with entity_paciente as wh_paciente
-- with entity_estabelecimento as wh_estabelecimento
-- with entity_vacina as wh_vacina
-- with fact_aplicacao as wh_aplicacao
-- with warehouse_cells
-- Every value of the tables that the feed gives.
SELECT * FROM warehouse_cells
