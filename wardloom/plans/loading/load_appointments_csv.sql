SELECT line_id, load_id, row_number() OVER (PARTITION BY load_id ORDER BY line_id) AS appointment_id,
       f[1]::TIMESTAMP AS date_time, f[2] AS status, f[3]::BIGINT AS patient_id, f[4]::BIGINT AS doctor_id
FROM ({{well_formed_records}})
WHERE target_table = 'appointments'
