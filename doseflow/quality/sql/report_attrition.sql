-- with join_patient
-- with join_facility_geo
-- with join_site
-- with exclude_sentinel
SELECT report, fate, count(*) AS doses, count(*) / (SELECT count(*) FROM wh_aplicacao) AS share
FROM (
    SELECT CASE WHEN id IN (SELECT id FROM join_patient) THEN 'counted' ELSE 'no_patient'
           END AS age_band,
           CASE
               WHEN id IN (SELECT id FROM join_facility_geo) THEN 'counted'
               WHEN estabelecimento_fk IN (SELECT id FROM wh_estabelecimento) THEN 'no_municipality'
               ELSE 'no_facility'
           END AS municipality,
           CASE
               WHEN id IN (SELECT id FROM exclude_sentinel) THEN 'counted'
               WHEN id IN (SELECT id FROM join_site WHERE local_anatomico IS NULL) THEN 'null_label'
               WHEN id IN (SELECT id FROM join_site) THEN 'unrecorded'
               ELSE 'no_site'
           END AS site
    FROM wh_aplicacao
) UNPIVOT (fate FOR report IN (age_band, municipality, site))
GROUP BY report, fate
