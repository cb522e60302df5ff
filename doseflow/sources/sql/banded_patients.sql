-- The stored patients with their age band.
SELECT id AS paciente_fk, sexo, idade, raca_cor_fk, municipio_fk AS residencia_fk,
       coalesce(band, 'Não Informado') AS faixa_etaria
FROM wh_paciente
LEFT JOIN (VALUES
    ('Crianças (0-11)', -2147483648, 11),
    ('Adolescentes (12-17)', 12, 17),
    ('Adultos (18-59)', 18, 59),
    ('Idosos (60+)', 60, 2147483647)
) bands(band, youngest, oldest) ON idade BETWEEN youngest AND oldest
