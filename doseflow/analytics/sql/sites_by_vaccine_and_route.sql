-- with exclude_sentinel
SELECT vacina_fk, via_administracao_fk, local_anatomico, descricao AS via,
       count(*) AS doses,
       count(*) / sum(count(*)) OVER practice AS share,
       (rank() OVER (practice ORDER BY count(*) DESC))::INT AS pos
FROM wh_aplicacao
JOIN exclude_sentinel USING (id)
LEFT JOIN wh_codigo ON tabela = 'ViaAdministracao' AND codigo = via_administracao_fk
GROUP BY vacina_fk, via_administracao_fk, local_anatomico, descricao
WINDOW practice AS (PARTITION BY vacina_fk, via_administracao_fk)
