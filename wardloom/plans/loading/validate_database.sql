WITH records AS MATERIALIZED ({{well_formed_records}}),
declared (target_table, n, column_name, role, required, max_length, parent) AS (
    VALUES ('departments', 1, 'department_id', 'primary_key', false, NULL, NULL),
           ('departments', 2, 'name', 'unique', true, 100, NULL),
           ('departments', 3, 'location', NULL, false, 50, NULL),
           ('doctors', 1, 'doctor_id', 'primary_key', false, NULL, NULL),
           ('doctors', 2, 'first_name', NULL, true, 50, NULL),
           ('doctors', 3, 'last_name', NULL, true, 50, NULL),
           ('doctors', 4, 'license_number', 'unique', true, 20, NULL),
           ('doctors', 6, 'department_id', NULL, true, NULL, 'departments'),
           ('patients', 1, 'patient_id', 'primary_key', false, NULL, NULL),
           ('patients', 2, 'dni', 'unique', true, 20, NULL),
           ('patients', 3, 'first_name', NULL, true, 50, NULL),
           ('patients', 4, 'last_name', NULL, true, 50, NULL),
           ('patients', 5, 'birth_date', NULL, true, NULL, NULL),
           ('patients', 6, 'gender', NULL, false, 1, NULL),
           ('patients', 7, 'email', NULL, false, 100, NULL),
           ('rooms', 1, 'room_id', 'primary_key', false, NULL, NULL),
           ('rooms', 2, 'room_number', 'unique', true, 10, NULL),
           ('rooms', 3, 'room_type', NULL, true, 20, NULL),
           ('rooms', 4, 'daily_rate', NULL, true, NULL, NULL),
           ('appointments', 1, 'date_time', NULL, true, NULL, NULL),
           ('appointments', 2, 'status', NULL, false, 20, NULL),
           ('appointments', 3, 'patient_id', NULL, true, NULL, 'patients'),
           ('appointments', 4, 'doctor_id', NULL, true, NULL, 'doctors'),
           ('admissions', 2, 'discharge_date', NULL, false, NULL, NULL),
           ('admissions', 3, 'diagnosis', NULL, true, NULL, NULL),
           ('admissions', 4, 'patient_id', NULL, true, NULL, 'patients'),
           ('admissions', 5, 'room_id', NULL, true, NULL, 'rooms'),
           ('admissions', 6, 'doctor_id', NULL, true, NULL, 'doctors')
), cells AS MATERIALIZED (
    SELECT *, if(ends_with(column_name, '_id'), try_cast(f[n] AS BIGINT)::VARCHAR, f[n]) AS v
    FROM records JOIN declared USING (target_table)
), found AS (
    SELECT line_id, 'malformed' AS kind, '' AS column_name FROM load_lines ANTI JOIN records USING (line_id)
    UNION ALL
    SELECT line_id, role, column_name FROM cells WHERE role IS NOT NULL
    QUALIFY if(v IS NULL, role = 'primary_key', count(*) OVER (PARTITION BY load_id, target_table, n, v) > 1)
    UNION ALL
    SELECT line_id, 'not_null', column_name FROM cells WHERE required AND v IS NULL
    UNION ALL
    SELECT line_id, 'foreign_key', column_name FROM cells c
    WHERE parent IS NOT NULL AND v IS NOT NULL AND NOT EXISTS (
        FROM cells p WHERE p.load_id = c.load_id AND p.target_table = c.parent AND p.n = 1 AND p.v = c.v)
    UNION ALL
    SELECT line_id, 'bounds', column_name FROM cells
    WHERE length(v) > max_length
       OR column_name = 'daily_rate' AND try_cast(regexp_extract(v, '\d+(\.\d{1,3})?') AS DOUBLE) > 99999999.9945
    UNION ALL
    SELECT line_id, 'check', column_name FROM cells
    WHERE CASE column_name
        WHEN 'gender' THEN v NOT IN ('M', 'F', 'O')
        WHEN 'room_type' THEN v NOT IN ('General', 'UCI', 'Privada')
        WHEN 'daily_rate' THEN try_cast(regexp_extract(v, '-?\d+(\.\d{1,3})?') AS DOUBLE) < -0.0045
        WHEN 'status' THEN v NOT IN ('Programada', 'Completada', 'Cancelada')
        WHEN 'discharge_date' THEN try_cast(v AS TIMESTAMP) < try_cast(f[1] AS TIMESTAMP) END
)
SELECT line_id, load_id, target_table, kind, column_name FROM found JOIN load_lines USING (line_id)
