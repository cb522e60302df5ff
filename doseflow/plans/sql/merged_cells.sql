-- with upsert_dose_corrections as wh_aplicacao
-- with merge_patients as wh_paciente
-- with warehouse_cells
-- Every value of the stored tables once doses and patients have been merged.
SELECT * FROM warehouse_cells
