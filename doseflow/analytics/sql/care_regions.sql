-- with residence_flows
WITH RECURSIVE best AS (
    SELECT DISTINCT ON (origem) origem, destino, doses
    FROM residence_flows
    WHERE origem <> destino
    ORDER BY doses DESC, destino
), strong AS (
    SELECT origem, destino FROM best
    WHERE doses * 10 >= (SELECT sum(doses) FROM residence_flows WHERE origem = best.origem)
), links AS (
    SELECT origem, destino FROM strong UNION ALL SELECT destino, origem FROM strong
), reached AS (
    SELECT codigo, codigo AS other FROM wh_municipio
    UNION
    SELECT codigo, destino FROM reached JOIN links ON origem = other
)
SELECT codigo, min(other) AS regiao, count(*) AS municipalities FROM reached GROUP BY codigo
