-- A record without keys counts for nothing, but makes every field appear.
WITH padded AS (SELECT * FROM dose_feed UNION ALL BY NAME SELECT 0 AS ord),
cells AS (
    SELECT 'Paciente' AS tabela, codigo_paciente AS id, ord, field, value
    FROM padded UNPIVOT INCLUDE NULLS (value FOR field IN (
        tipo_sexo_paciente, numero_idade_paciente, numero_cep_paciente,
        descricao_nacionalidade_paciente, codigo_raca_cor_paciente, codigo_municipio_paciente,
        codigo_etnia_indigena_paciente))
    UNION ALL
    SELECT 'Estabelecimento', codigo_cnes_estabelecimento, ord, field, value
    FROM padded UNPIVOT INCLUDE NULLS (value FOR field IN (
        nome_razao_social_estabelecimento, nome_fantasia_estalecimento,
        codigo_municipio_estabelecimento, codigo_tipo_estabelecimento,
        codigo_natureza_estabelecimento))
    UNION ALL
    SELECT 'Vacina', codigo_vacina, ord, field, value
    FROM padded UNPIVOT INCLUDE NULLS (value FOR field IN (
        descricao_vacina, sigla_vacina, codigo_vacina_fabricante, codigo_vacina_grupo_atendimento,
        codigo_vacina_categoria_atendimento))
), compared AS (
    SELECT *, first_value(value) OVER (PARTITION BY tabela, field, id ORDER BY ord) AS frozen
    FROM cells
)
SELECT tabela, field,
       count(id) AS records,
       count(id) FILTER (value IS DISTINCT FROM frozen) AS differing,
       count(DISTINCT id) FILTER (value IS DISTINCT FROM frozen) AS keys_affected,
       count(DISTINCT id) FILTER (frozen IS NULL AND value IS NOT NULL) AS keys_fillable
FROM compared
GROUP BY ALL
