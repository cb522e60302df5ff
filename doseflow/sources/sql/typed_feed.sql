-- with day_of_text
-- The feed with each record's day, its age as an integer, and its days of delay.
SELECT dose_feed.*,
       dia,
       CASE WHEN regexp_full_match(numero_idade_paciente, ' *[+-]?\d+(\.0+)? *')
            THEN try_cast(split_part(numero_idade_paciente, '.', 1) AS INT) END AS idade,
       make_timestamp(epoch_us(received_at))::DATE - dia AS delay
FROM dose_feed LEFT JOIN day_of_text ON written = data_vacina
