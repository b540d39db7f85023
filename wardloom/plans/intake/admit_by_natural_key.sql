WITH decided AS (
    SELECT request_id, requested_at, patient_id, r.room_id, daily_rate,
           CASE WHEN patient_id IS NULL THEN 'unknown_patient'
                WHEN r.room_id IS NULL THEN 'unknown_room'
                WHEN NOT EXISTS (FROM doctors) THEN 'no_doctor'
                ELSE 'admitted' END AS outcome
    FROM (SELECT DISTINCT * FROM intake_requests WHERE request_kind = 'by_natural_key')
    LEFT JOIN patients USING (dni) LEFT JOIN rooms r USING (room_number)
), written AS (
    SELECT request_id,
           (SELECT coalesce(max(admission_id), 0) FROM admissions) + row_number() OVER (ORDER BY request_id) AS admission_id,
           requested_at AS admission_date, 'Ingreso Bloqueado Seguro' AS diagnosis, patient_id, room_id,
           (SELECT min(doctor_id) FROM doctors) AS doctor_id, daily_rate
    FROM decided WHERE outcome = 'admitted'
)
SELECT request_id, outcome, written.* EXCLUDE (request_id) FROM decided LEFT JOIN written USING (request_id)
