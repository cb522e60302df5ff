SELECT status_documento, count(*) AS doses FROM wh_aplicacao GROUP BY 1
