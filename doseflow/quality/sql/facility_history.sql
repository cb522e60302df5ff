WITH described AS (
    SELECT codigo_cnes_estabelecimento AS id, ord,
           row_number() OVER (PARTITION BY id ORDER BY ord) AS nth,
           count(*) OVER (PARTITION BY id) AS total,
           {razao_social: nome_razao_social_estabelecimento,
            nome_fantasia: nome_fantasia_estalecimento,
            municipio_fk: codigo_municipio_estabelecimento,
            tipo_fk: codigo_tipo_estabelecimento,
            natureza_fk: codigo_natureza_estabelecimento} AS state
    FROM dose_feed
    WHERE id IS NOT NULL
), changes AS (
    SELECT * FROM described
    QUALIFY nth = 1 OR state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY ord)
)
SELECT id,
       row_number() OVER in_order AS version_no,
       ord AS from_ord,
       lead(ord) OVER in_order AS to_ord,
       lead(nth, 1, total + 1) OVER in_order - nth AS records,
       state.*
FROM changes
WINDOW in_order AS (PARTITION BY id ORDER BY ord)
