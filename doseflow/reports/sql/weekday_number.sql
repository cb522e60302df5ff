-- with dated_doses
SELECT id, data_aplicacao, dayofweek(dia)::INT AS weekday FROM dated_doses
