-- The 67 warehouse columns, and whether each is its table's key.
SELECT tabela, unnest(names) AS coluna, generate_subscripts(names, 1) = 1 AS is_key
FROM (VALUES
    ('RacaCor', ['codigo', 'descricao']),
    ('EtniaIndigena', ['codigo', 'descricao']),
    ('Fabricante', ['codigo', 'descricao']),
    ('DoseVacina', ['codigo', 'descricao']),
    ('GrupoAtendimento', ['codigo', 'descricao']),
    ('CategoriaAtendimento', ['codigo', 'descricao']),
    ('TipoEstabelecimento', ['codigo', 'descricao']),
    ('NaturezaEstabelecimento', ['codigo', 'descricao']),
    ('LocalAplicacao', ['codigo', 'descricao']),
    ('ViaAdministracao', ['codigo', 'descricao']),
    ('EstrategiaVacinacao', ['codigo', 'descricao']),
    ('CondicaoMaternal', ['codigo', 'descricao']),
    ('OrigemRegistro', ['codigo', 'descricao']),
    ('SistemaOrigem', ['codigo', 'descricao']),
    ('UF', ['sigla', 'nome']),
    ('Municipio', ['codigo', 'nome', 'uf_sigla']),
    ('Paciente', ['id', 'sexo', 'idade', 'cep', 'nacionalidade', 'raca_cor_fk', 'municipio_fk',
        'etnia_indigena_fk']),
    ('Estabelecimento', ['id', 'razao_social', 'nome_fantasia', 'municipio_fk', 'tipo_fk',
        'natureza_fk']),
    ('Vacina', ['id', 'descricao', 'sigla', 'fabricante_fk', 'grupo_atendimento_fk',
        'categoria_atendimento_fk']),
    ('Aplicacao', ['id', 'data_aplicacao', 'lote', 'status_documento', 'paciente_fk', 'vacina_fk',
        'estabelecimento_fk', 'dose_fk', 'local_aplicacao_fk', 'via_administracao_fk',
        'estrategia_fk', 'condicao_maternal_fk', 'origem_registro_fk', 'sistema_origem_fk'])
) declared(tabela, names)
