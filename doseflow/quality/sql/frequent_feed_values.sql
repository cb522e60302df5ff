-- with field_values
SELECT field, value AS valor, n AS records
FROM field_values
WHERE field IN ('codigo_documento', 'codigo_paciente', 'codigo_cnes_estabelecimento',
                'codigo_lote_vacina', 'numero_cep_paciente')
  AND value IS NOT NULL
  AND n * 200 >= (SELECT count(*) FROM dose_feed)
