WITH requests AS (
    SELECT DISTINCT * FROM intake_requests
), registrations AS (
    SELECT DISTINCT ON (dni) dni, request_id
    FROM requests
    WHERE ({{../loading/valid_person}}) AND dni NOT IN (SELECT dni FROM patients) AND CASE request_kind
        WHEN 'register_and_book' THEN doctor_id IN (SELECT doctor_id FROM doctors)
        WHEN 'with_fallback' THEN EXISTS (FROM doctors)
            AND (room_id IN (SELECT room_id FROM rooms) OR EXISTS (FROM rooms WHERE room_type = 'General')) END
    ORDER BY request_id
), decided AS (
    SELECT request_id, request_kind,
           coalesce(CASE request_kind
               WHEN 'from_appointment' THEN appointment_id IN (SELECT appointment_id FROM appointments)
                   AND EXISTS (FROM rooms WHERE room_type = 'UCI')
               WHEN 'by_natural_key' THEN room_number IN (SELECT room_number FROM rooms) AND EXISTS (FROM doctors)
                   AND (dni IN (SELECT dni FROM patients)
                        OR EXISTS (FROM registrations r WHERE r.dni = q.dni AND r.request_id < q.request_id))
               ELSE request_id IN (SELECT request_id FROM registrations) END, false) AS accepted
    FROM requests q
)
SELECT *,
       (accepted AND request_kind IN ('with_fallback', 'register_and_book'))::INTEGER AS patients_added,
       (accepted AND request_kind = 'register_and_book')::INTEGER AS appointments_added,
       (accepted AND request_kind <> 'register_and_book')::INTEGER AS admissions_added
FROM decided
