-- with day_of_text
-- The stored doses with their day and weekday.
SELECT wh_aplicacao.*,
       dia,
       ['Domingo', 'Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado'][dayofweek(dia) + 1]
           AS dia_semana
FROM wh_aplicacao LEFT JOIN day_of_text ON written = data_aplicacao
