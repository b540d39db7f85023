WITH requests AS (
    SELECT DISTINCT request_id, requested_at, dni, ({{../loading/valid_person}}) AS is_valid,
           r.room_id IS NOT NULL AS is_preferred,
           coalesce(r.room_id, (SELECT min(room_id) FROM rooms WHERE room_type = 'General')) AS bed,
           (SELECT min(doctor_id) FROM doctors) AS doctor
    FROM intake_requests q LEFT JOIN rooms r ON r.room_id = q.room_id
    WHERE request_kind = 'with_fallback'
), decided AS (
    SELECT *,
           CASE WHEN NOT is_valid THEN 'invalid_patient'
                WHEN dni IN (SELECT dni FROM patients) OR EXISTS (
                    FROM requests e WHERE e.dni = q.dni AND e.request_id < q.request_id
                                      AND e.is_valid AND e.bed IS NOT NULL AND e.doctor IS NOT NULL) THEN 'duplicate_dni'
                WHEN bed IS NULL OR doctor IS NULL THEN 'unavailable'
                WHEN is_preferred THEN 'preferred'
                ELSE 'fallback' END AS outcome
    FROM requests q
), written AS (
    SELECT request_id,
           (SELECT coalesce(max(admission_id), 0) FROM admissions) + row_number() OVER (ORDER BY request_id) AS admission_id,
           requested_at AS admission_date,
           if(is_preferred, 'Observación Preferencial', 'Observación Estándar (Fallback)') AS diagnosis,
           (SELECT coalesce(max(patient_id), 0) FROM patients) + row_number() OVER (ORDER BY request_id) AS patient_id,
           room_id, doctor AS doctor_id, room_type
    FROM decided JOIN rooms ON room_id = bed
    WHERE outcome IN ('preferred', 'fallback')
)
SELECT request_id, dni, outcome, written.* EXCLUDE (request_id) FROM decided LEFT JOIN written USING (request_id)
