SELECT id, idade,
       idade < 12 AS too_young, idade BETWEEN 12 AND 17 AS in_range, idade > 17 AS too_old
FROM wh_paciente
