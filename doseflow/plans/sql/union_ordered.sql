-- with offered_places
SELECT codigo, nome, uf_sigla, side, ord FROM offered_places WHERE codigo IS NOT NULL
