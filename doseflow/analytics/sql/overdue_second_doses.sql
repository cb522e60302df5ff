-- with course_starts
SELECT paciente_fk, vacina_fk, first_dose, estabelecimento_fk,
       (DATE '2025-12-31' - first_dose - 90)::INT AS days_overdue
FROM course_starts
WHERE days_overdue > 0 AND (second_dose <= DATE '2025-12-31') IS NOT TRUE
