WITH requests AS (
    SELECT DISTINCT request_id, requested_at, dni, doctor_id, ({{../loading/valid_person}}) AS is_valid,
           doctor_id IN (SELECT doctor_id FROM doctors) AS has_doctor
    FROM intake_requests
    WHERE request_kind = 'register_and_book'
), decided AS (
    SELECT *,
           CASE WHEN NOT is_valid THEN 'invalid_patient'
                WHEN dni IN (SELECT dni FROM patients) OR EXISTS (
                    FROM requests e WHERE e.dni = q.dni AND e.request_id < q.request_id AND e.is_valid AND e.has_doctor)
                    THEN 'duplicate_dni'
                WHEN doctor_id IS NULL THEN 'missing_doctor'
                WHEN NOT has_doctor THEN 'unknown_doctor'
                ELSE 'booked' END AS outcome
    FROM requests q
), written AS (
    SELECT request_id,
           (SELECT coalesce(max(appointment_id), 0) FROM appointments)
               + row_number() OVER (ORDER BY request_id) AS appointment_id,
           requested_at AS date_time, 'Programada' AS status,
           (SELECT coalesce(max(patient_id), 0) FROM patients) + row_number() OVER (ORDER BY request_id) AS patient_id,
           doctor_id
    FROM decided WHERE outcome = 'booked'
)
SELECT request_id, dni, outcome, written.* EXCLUDE (request_id) FROM decided LEFT JOIN written USING (request_id)
