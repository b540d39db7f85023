SELECT load_id, f[1]::TIMESTAMP AS admission_date, f[2]::TIMESTAMP AS discharge_date, f[3] AS diagnosis,
       f[4]::BIGINT AS patient_id, f[5]::BIGINT AS room_id, f[6]::BIGINT AS doctor_id
FROM ({{../plans/loading/well_formed_records}})
WHERE target_table = 'admissions'
