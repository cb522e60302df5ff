SELECT codigo_documento AS id,
       data_vacina AS data_aplicacao,
       codigo_lote_vacina AS lote,
       status_documento,
       codigo_paciente AS paciente_fk,
       codigo_vacina AS vacina_fk,
       codigo_cnes_estabelecimento AS estabelecimento_fk,
       codigo_dose_vacina AS dose_fk,
       codigo_local_aplicacao AS local_aplicacao_fk,
       codigo_via_administracao AS via_administracao_fk,
       codigo_estrategia_vacinacao AS estrategia_fk,
       codigo_condicao_maternal AS condicao_maternal_fk,
       codigo_origem_registro AS origem_registro_fk,
       codigo_sistema_origem AS sistema_origem_fk,
       ord
FROM dose_feed
