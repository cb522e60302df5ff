-- with filter_municipio
SELECT kind.descricao AS tipo, nature.descricao AS natureza,
       count(*) AS doses, count(DISTINCT estabelecimento_fk) AS facilities
FROM filter_municipio
JOIN wh_estabelecimento facility ON facility.id = estabelecimento_fk
LEFT JOIN wh_codigo kind ON kind.tabela = 'TipoEstabelecimento' AND kind.codigo = tipo_fk
LEFT JOIN wh_codigo nature
    ON nature.tabela = 'NaturezaEstabelecimento' AND nature.codigo = natureza_fk
GROUP BY 1, 2
