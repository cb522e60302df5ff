-- Every record's code and label for each of the 14 code tables.
SELECT ord, offer.*
FROM dose_feed, LATERAL (VALUES
    ('RacaCor', codigo_raca_cor_paciente, nome_raca_cor_paciente),
    ('EtniaIndigena', codigo_etnia_indigena_paciente, nome_etnia_indigena_paciente),
    ('Fabricante', codigo_vacina_fabricante, descricao_vacina_fabricante),
    ('DoseVacina', codigo_dose_vacina, descricao_dose_vacina),
    ('GrupoAtendimento', codigo_vacina_grupo_atendimento, descricao_vacina_grupo_atendimento),
    ('CategoriaAtendimento', codigo_vacina_categoria_atendimento,
        descricao_vacina_categoria_atendimento),
    ('TipoEstabelecimento', codigo_tipo_estabelecimento, descricao_tipo_estabelecimento),
    ('NaturezaEstabelecimento', codigo_natureza_estabelecimento,
        descricao_natureza_estabelecimento),
    ('LocalAplicacao', codigo_local_aplicacao, descricao_local_aplicacao),
    ('ViaAdministracao', codigo_via_administracao, descricao_via_administracao),
    ('EstrategiaVacinacao', codigo_estrategia_vacinacao, descricao_estrategia_vacinacao),
    ('CondicaoMaternal', codigo_condicao_maternal, descricao_condicao_maternal),
    ('OrigemRegistro', codigo_origem_registro, descricao_origem_registro),
    ('SistemaOrigem', codigo_sistema_origem, descricao_sistema_origem)
) offer(tabela, codigo, descricao)
