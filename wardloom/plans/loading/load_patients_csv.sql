SELECT line_id, load_id, f[1]::BIGINT AS patient_id, f[2] AS dni, f[3] AS first_name, f[4] AS last_name,
       f[5]::DATE AS birth_date, f[6] AS gender, f[7] AS email
FROM ({{well_formed_records}})
WHERE target_table = 'patients'
