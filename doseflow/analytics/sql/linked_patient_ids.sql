WITH RECURSIVE named AS (
    SELECT DISTINCT codigo_documento, codigo_paciente AS id
    FROM dose_feed
    WHERE codigo_documento <> '' AND codigo_paciente <> ''
), links AS (
    SELECT a.id, b.id AS other FROM named a JOIN named b USING (codigo_documento) WHERE a.id <> b.id
), reached AS (
    SELECT id, other FROM links
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
)
SELECT id AS codigo_paciente, min(other) AS person, count(*) AS ids FROM reached GROUP BY id
