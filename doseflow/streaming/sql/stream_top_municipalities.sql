-- with fact_aplicacao as wh_aplicacao
-- with top_municipalities
SELECT * FROM top_municipalities
