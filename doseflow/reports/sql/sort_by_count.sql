SELECT vacina_fk, count(*) AS doses FROM wh_aplicacao GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST
