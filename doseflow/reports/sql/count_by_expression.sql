-- with dated_doses
SELECT date_trunc('month', dia)::DATE AS label, count(*) AS doses FROM dated_doses GROUP BY 1
