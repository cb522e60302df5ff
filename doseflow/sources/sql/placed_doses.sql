-- with dated_doses
-- The stored doses whose facility has a municipality, with that place.
SELECT dose.*, facility.municipio_fk, place.nome AS municipio, place.uf_sigla
FROM dated_doses dose, wh_estabelecimento facility, wh_municipio place
WHERE facility.id = dose.estabelecimento_fk AND place.codigo = facility.municipio_fk
