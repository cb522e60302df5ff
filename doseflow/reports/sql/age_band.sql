-- with banded_patients
SELECT paciente_fk, idade, faixa_etaria FROM banded_patients
