-- The 20 foreign keys.
SELECT *
FROM (VALUES
    ('Municipio', 'uf_sigla', 'UF'),
    ('Paciente', 'raca_cor_fk', 'RacaCor'),
    ('Paciente', 'municipio_fk', 'Municipio'),
    ('Paciente', 'etnia_indigena_fk', 'EtniaIndigena'),
    ('Estabelecimento', 'municipio_fk', 'Municipio'),
    ('Estabelecimento', 'tipo_fk', 'TipoEstabelecimento'),
    ('Estabelecimento', 'natureza_fk', 'NaturezaEstabelecimento'),
    ('Vacina', 'fabricante_fk', 'Fabricante'),
    ('Vacina', 'grupo_atendimento_fk', 'GrupoAtendimento'),
    ('Vacina', 'categoria_atendimento_fk', 'CategoriaAtendimento'),
    ('Aplicacao', 'paciente_fk', 'Paciente'),
    ('Aplicacao', 'vacina_fk', 'Vacina'),
    ('Aplicacao', 'estabelecimento_fk', 'Estabelecimento'),
    ('Aplicacao', 'dose_fk', 'DoseVacina'),
    ('Aplicacao', 'local_aplicacao_fk', 'LocalAplicacao'),
    ('Aplicacao', 'via_administracao_fk', 'ViaAdministracao'),
    ('Aplicacao', 'estrategia_fk', 'EstrategiaVacinacao'),
    ('Aplicacao', 'condicao_maternal_fk', 'CondicaoMaternal'),
    ('Aplicacao', 'origem_registro_fk', 'OrigemRegistro'),
    ('Aplicacao', 'sistema_origem_fk', 'SistemaOrigem')
) link(tabela, coluna, parent)
