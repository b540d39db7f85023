WITH fed AS ({{../../streaming/stream_merge_appointments}}
), discharged AS ({{record_discharges}}
), appended AS ({{append_admissions}}
), priced AS ({{../maintenance/upsert_rooms}}
), merged AS ({{upsert_patients}}
), accepted AS (
    SELECT q.*, patients_added, admissions_added, row_number() OVER (ORDER BY request_id) AS turn
    FROM (WITH appointments AS (FROM fed), rooms AS (FROM priced), patients AS (FROM merged)
          FROM ({{../intake/process_intake_queue}}))
    JOIN (SELECT DISTINCT * FROM intake_requests) q USING (request_id)
    WHERE accepted
), documents_held AS (
    SELECT patient_id, dni FROM merged
    UNION ALL
    SELECT (SELECT coalesce(max(patient_id), 0) FROM merged) + turn, dni FROM accepted WHERE patients_added = 1
), before_requests AS (
    SELECT 'stored' AS origin, admission_id AS origin_id, admission_id, admission_date, discharge_date, patient_id
    FROM discharged
    UNION ALL
    SELECT 'staged', row_id, admission_id, admission_date, discharge_date, patient_id FROM appended
)
SELECT * EXCLUDE (patient_id) FROM before_requests LEFT JOIN documents_held USING (patient_id)
UNION ALL
SELECT 'request', request_id, (SELECT coalesce(max(admission_id), 0) FROM before_requests) + turn, requested_at, NULL,
       if(request_kind = 'from_appointment', held.dni, accepted.dni)
FROM accepted LEFT JOIN fed USING (appointment_id) LEFT JOIN documents_held held USING (patient_id)
WHERE admissions_added = 1
