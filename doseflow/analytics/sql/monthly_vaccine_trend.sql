-- with dated_doses
WITH months AS (
    SELECT vacina_fk, date_trunc('month', dia)::DATE AS mes, count(*) AS doses
    FROM dated_doses
    WHERE vacina_fk IS NOT NULL AND dia IS NOT NULL
    GROUP BY ALL
)
SELECT this.vacina_fk, this.mes, sigla, this.doses,
       this.doses / earlier.doses - 1 AS growth,
       this.doses / sum(this.doses) OVER (PARTITION BY this.mes) AS share
FROM months this
LEFT JOIN months earlier
    ON earlier.vacina_fk = this.vacina_fk AND earlier.mes = this.mes - INTERVAL 1 MONTH
LEFT JOIN wh_vacina ON id = this.vacina_fk
