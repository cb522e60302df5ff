-- with dated_doses
SELECT vacina_fk,
       translate(trim(lote, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
           AS lote,
       count(*) AS doses,
       count(DISTINCT paciente_fk) AS patients,
       count(DISTINCT estabelecimento_fk) AS facilities,
       count(DISTINCT municipio_fk) AS municipalities,
       min(dia) AS first_used,
       max(dia) AS last_used
FROM dated_doses dose LEFT JOIN wh_estabelecimento facility ON facility.id = estabelecimento_fk
WHERE trim(dose.lote, ' ') <> ''
GROUP BY 1, 2
