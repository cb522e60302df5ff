SELECT DISTINCT ON (id)
       codigo_vacina AS id,
       descricao_vacina AS descricao,
       sigla_vacina AS sigla,
       codigo_vacina_fabricante AS fabricante_fk,
       codigo_vacina_grupo_atendimento AS grupo_atendimento_fk,
       codigo_vacina_categoria_atendimento AS categoria_atendimento_fk
FROM dose_feed
WHERE id IS NOT NULL
ORDER BY ord
