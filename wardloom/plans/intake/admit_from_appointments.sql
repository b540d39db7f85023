WITH decided AS (
    SELECT request_id, requested_at, appointment_id, a.patient_id, a.doctor_id,
           (SELECT min(room_id) FROM rooms WHERE room_type = 'UCI') AS icu_room_id,
           CASE WHEN a.patient_id IS NULL THEN 'unknown_appointment'
                WHEN NOT EXISTS (FROM rooms WHERE room_type = 'UCI') THEN 'no_room'
                ELSE 'admitted' END AS outcome
    FROM (SELECT DISTINCT * FROM intake_requests WHERE request_kind = 'from_appointment')
    LEFT JOIN appointments a USING (appointment_id)
), written AS (
    SELECT request_id, 'Completada' AS status,
           (SELECT coalesce(max(admission_id), 0) FROM admissions) + row_number() OVER (ORDER BY request_id) AS admission_id,
           requested_at AS admission_date, 'Ingreso de Urgencia - Derivado de Consulta' AS diagnosis,
           patient_id, icu_room_id AS room_id, doctor_id
    FROM decided WHERE outcome = 'admitted'
)
SELECT request_id, appointment_id, outcome, written.* EXCLUDE (request_id) FROM decided LEFT JOIN written USING (request_id)
