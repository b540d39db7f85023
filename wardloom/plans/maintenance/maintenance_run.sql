WITH icu_patients AS (
    SELECT patient_id
    FROM admissions
    JOIN (WITH with_new_wing AS ({{insert_rooms}})
          FROM (WITH rooms AS (FROM with_new_wing) FROM ({{upsert_rooms}}))) USING (room_id)
    WHERE room_type = 'UCI' AND admission_date > TIMESTAMP '2023-10-01'
), after_cancelling AS (
    SELECT a.* REPLACE (
               if(status = 'Programada' AND (location = 'Edificio C' OR patient_id IN (FROM icu_patients)),
                  'Cancelada', status) AS status),
           location
    FROM appointments a LEFT JOIN doctors USING (doctor_id) LEFT JOIN departments USING (department_id)
), after_purging AS (
    SELECT * EXCLUDE (location) FROM after_cancelling WHERE (status = 'Cancelada' AND location = 'Edificio D') IS NOT TRUE
)
SELECT * FROM (WITH appointments AS (FROM after_purging) {{archive_appointments}})
