-- with typed_feed
WITH RECURSIVE records AS (
    SELECT ord, codigo_vacina AS vaccine, codigo_dose_vacina AS dose, dia,
           CASE WHEN trim(codigo_documento, '0') <> '' THEN codigo_documento END AS document,
           CASE WHEN trim(codigo_paciente, '0') <> '' THEN codigo_paciente END AS id
    FROM typed_feed
), links AS (
    SELECT DISTINCT a.id, b.id AS other FROM records a JOIN records b USING (document)
), reached AS (
    SELECT id, id AS other FROM records
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
), named AS (
    FROM records LEFT JOIN (SELECT id, min(other) AS person FROM reached GROUP BY id) USING (id)
), latest AS (
    SELECT DISTINCT ON (document) * FROM named WHERE document IS NOT NULL ORDER BY ord DESC
), documents AS (
    SELECT a.document, a.ord AS latest_ord, coalesce(min(b.ord), a.ord) AS kept_ord
    FROM latest a LEFT JOIN latest b USING (person, vaccine, dose, dia)
    GROUP BY a.document, a.ord
)
SELECT ord, person,
       CASE
           WHEN document IS NULL THEN 'no_document'
           WHEN ord <> latest_ord THEN 'superseded'
           WHEN ord <> kept_ord THEN 'double'
           ELSE 'kept'
       END AS fate,
       kept_ord
FROM named LEFT JOIN documents USING (document)
