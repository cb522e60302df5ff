-- with join_patient
-- with join_facility_geo
SELECT * FROM join_patient JOIN join_facility_geo USING (id)
