-- with course_starts
SELECT vacina_fk, date_trunc('month', first_dose)::DATE AS mes,
       count(*) AS started,
       count(second_dose) AS completed,
       1 - count(second_dose) / count(*) AS dropout
FROM course_starts
GROUP BY ALL
