-- with dated_doses
SELECT id, data_aplicacao, dia_semana FROM dated_doses
