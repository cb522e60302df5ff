SELECT codigo_paciente AS id,
       tipo_sexo_paciente AS sexo,
       CASE WHEN regexp_full_match(numero_idade_paciente, ' *[+-]?\d+(\.0+)? *')
            THEN try_cast(split_part(numero_idade_paciente, '.', 1) AS INT) END AS idade,
       numero_cep_paciente AS cep,
       descricao_nacionalidade_paciente AS nacionalidade,
       codigo_raca_cor_paciente AS raca_cor_fk,
       codigo_municipio_paciente AS municipio_fk,
       codigo_etnia_indigena_paciente AS etnia_indigena_fk,
       ord
FROM dose_feed
