-- with typed_feed
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY codigo_documento ORDER BY ord) AS nth FROM typed_feed
)
SELECT ord, reason, codigo_documento
FROM numbered, LATERAL (VALUES
    ('no_document', codigo_documento IS NULL),
    ('no_patient', codigo_paciente IS NULL),
    ('no_facility', codigo_cnes_estabelecimento IS NULL),
    ('no_vaccine', codigo_vacina IS NULL),
    ('repeated_document', codigo_documento IS NOT NULL AND nth > 1),
    ('bad_date', dia IS NULL),
    ('bad_age', idade IS NULL)
) rules(reason, broken)
WHERE broken
