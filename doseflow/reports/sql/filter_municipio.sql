-- with join_facility_geo
SELECT * FROM join_facility_geo WHERE municipio = 'BELO HORIZONTE'
