-- The table "elements" with each JSON record spread over the 51 fields.
SELECT * EXCLUDE (element),
    element ->> 'codigo_documento' AS codigo_documento,
    element ->> 'data_vacina' AS data_vacina,
    element ->> 'codigo_lote_vacina' AS codigo_lote_vacina,
    element ->> 'status_documento' AS status_documento,
    element ->> 'codigo_paciente' AS codigo_paciente,
    element ->> 'tipo_sexo_paciente' AS tipo_sexo_paciente,
    element ->> 'numero_idade_paciente' AS numero_idade_paciente,
    element ->> 'numero_cep_paciente' AS numero_cep_paciente,
    element ->> 'descricao_nacionalidade_paciente' AS descricao_nacionalidade_paciente,
    element ->> 'codigo_raca_cor_paciente' AS codigo_raca_cor_paciente,
    element ->> 'nome_raca_cor_paciente' AS nome_raca_cor_paciente,
    element ->> 'codigo_etnia_indigena_paciente' AS codigo_etnia_indigena_paciente,
    element ->> 'nome_etnia_indigena_paciente' AS nome_etnia_indigena_paciente,
    element ->> 'codigo_municipio_paciente' AS codigo_municipio_paciente,
    element ->> 'nome_municipio_paciente' AS nome_municipio_paciente,
    element ->> 'sigla_uf_paciente' AS sigla_uf_paciente,
    element ->> 'nome_uf_paciente' AS nome_uf_paciente,
    element ->> 'codigo_cnes_estabelecimento' AS codigo_cnes_estabelecimento,
    element ->> 'nome_razao_social_estabelecimento' AS nome_razao_social_estabelecimento,
    element ->> 'nome_fantasia_estalecimento' AS nome_fantasia_estalecimento,
    element ->> 'codigo_municipio_estabelecimento' AS codigo_municipio_estabelecimento,
    element ->> 'nome_municipio_estabelecimento' AS nome_municipio_estabelecimento,
    element ->> 'sigla_uf_estabelecimento' AS sigla_uf_estabelecimento,
    element ->> 'nome_uf_estabelecimento' AS nome_uf_estabelecimento,
    element ->> 'codigo_tipo_estabelecimento' AS codigo_tipo_estabelecimento,
    element ->> 'descricao_tipo_estabelecimento' AS descricao_tipo_estabelecimento,
    element ->> 'codigo_natureza_estabelecimento' AS codigo_natureza_estabelecimento,
    element ->> 'descricao_natureza_estabelecimento' AS descricao_natureza_estabelecimento,
    element ->> 'codigo_vacina' AS codigo_vacina,
    element ->> 'descricao_vacina' AS descricao_vacina,
    element ->> 'sigla_vacina' AS sigla_vacina,
    element ->> 'codigo_vacina_fabricante' AS codigo_vacina_fabricante,
    element ->> 'descricao_vacina_fabricante' AS descricao_vacina_fabricante,
    element ->> 'codigo_vacina_grupo_atendimento' AS codigo_vacina_grupo_atendimento,
    element ->> 'descricao_vacina_grupo_atendimento' AS descricao_vacina_grupo_atendimento,
    element ->> 'codigo_vacina_categoria_atendimento' AS codigo_vacina_categoria_atendimento,
    element ->> 'descricao_vacina_categoria_atendimento' AS descricao_vacina_categoria_atendimento,
    element ->> 'codigo_dose_vacina' AS codigo_dose_vacina,
    element ->> 'descricao_dose_vacina' AS descricao_dose_vacina,
    element ->> 'codigo_local_aplicacao' AS codigo_local_aplicacao,
    element ->> 'descricao_local_aplicacao' AS descricao_local_aplicacao,
    element ->> 'codigo_via_administracao' AS codigo_via_administracao,
    element ->> 'descricao_via_administracao' AS descricao_via_administracao,
    element ->> 'codigo_estrategia_vacinacao' AS codigo_estrategia_vacinacao,
    element ->> 'descricao_estrategia_vacinacao' AS descricao_estrategia_vacinacao,
    element ->> 'codigo_condicao_maternal' AS codigo_condicao_maternal,
    element ->> 'descricao_condicao_maternal' AS descricao_condicao_maternal,
    element ->> 'codigo_origem_registro' AS codigo_origem_registro,
    element ->> 'descricao_origem_registro' AS descricao_origem_registro,
    element ->> 'codigo_sistema_origem' AS codigo_sistema_origem,
    element ->> 'descricao_sistema_origem' AS descricao_sistema_origem
FROM elements
