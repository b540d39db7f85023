WITH deciding AS (
    SELECT DISTINCT ON (appointment_id) * FROM ({{stream_ingest_feed}}) ORDER BY event_time DESC, event_id DESC
)
SELECT * FROM appointments ANTI JOIN deciding USING (appointment_id)
UNION ALL
SELECT appointment_id, date_time, status, patient_id, doctor_id FROM deciding WHERE change_kind <> 'delete'
