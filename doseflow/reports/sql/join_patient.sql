SELECT dose.id, paciente_fk, sexo, idade
FROM wh_aplicacao dose JOIN wh_paciente patient ON patient.id = paciente_fk
