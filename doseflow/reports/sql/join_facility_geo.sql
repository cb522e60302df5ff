-- with placed_doses
SELECT id, estabelecimento_fk, municipio_fk, municipio, uf_sigla FROM placed_doses
