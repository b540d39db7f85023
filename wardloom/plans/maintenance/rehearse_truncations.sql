WITH sizes (table_name, row_count, largest_id) AS (
    SELECT 'departments', count(*), max(department_id) FROM departments
    UNION ALL SELECT 'doctors', count(*), max(doctor_id) FROM doctors
    UNION ALL SELECT 'patients', count(*), max(patient_id) FROM patients
    UNION ALL SELECT 'rooms', count(*), max(room_id) FROM rooms
    UNION ALL SELECT 'appointments', count(*), max(appointment_id) FROM appointments
    UNION ALL SELECT 'admissions', count(*), max(admission_id) FROM admissions
), requests (request, emptied) AS (
    VALUES ('departments', ['departments', 'doctors', 'appointments', 'admissions']),
           ('rooms', ['rooms', 'admissions']),
           ('appointments', ['appointments']),
           ('doctors,patients', ['doctors', 'patients', 'appointments', 'admissions']),
           ('all', ['departments', 'doctors', 'patients', 'rooms', 'appointments', 'admissions'])
)
SELECT request, table_name, list_contains(emptied, table_name) AS truncated, row_count AS rows_before,
       if(truncated, 0, row_count) AS rows_after, if(truncated, 1, coalesce(largest_id, 0) + 1) AS next_id
FROM requests, sizes
