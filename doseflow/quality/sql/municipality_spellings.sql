-- with join_facility_geo
SELECT trim(regexp_replace(upper(strip_accents(nome)), ' +', ' ', 'g'), ' ') AS plain,
       nome,
       count(id) AS doses,
       count(*) OVER alike AS spellings,
       (sum(count(id)) OVER alike - count(id))::BIGINT AS missed_doses
FROM wh_municipio LEFT JOIN join_facility_geo ON municipio_fk = codigo
WHERE nome IS NOT NULL
GROUP BY plain, nome
WINDOW alike AS (PARTITION BY plain)
QUALIFY spellings > 1
