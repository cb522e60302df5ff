WITH versions AS (SELECT DISTINCT * EXCLUDE (ord, received_at) FROM dose_feed),
varying AS (
    SELECT codigo_documento, field
    FROM versions UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (codigo_documento))))
    GROUP BY codigo_documento, field
    HAVING count(DISTINCT [value]) > 1
)
SELECT codigo_documento,
       count(*) AS records,
       (SELECT count(*) FROM versions WHERE codigo_documento = feed.codigo_documento) AS versions,
       min(ord) AS first_ord,
       max(ord) AS last_ord,
       (SELECT coalesce(string_agg(field, ',' ORDER BY field), '') FROM varying
        WHERE codigo_documento = feed.codigo_documento) AS differing_fields
FROM dose_feed feed
WHERE codigo_documento IS NOT NULL
GROUP BY codigo_documento
HAVING count(*) > 1
