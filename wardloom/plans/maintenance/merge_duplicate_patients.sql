WITH clusters AS ({{../linkage/duplicate_patient_clusters}}), stored (table_name, row_id, patient_id) AS (
    SELECT 'patients', patient_id, patient_id FROM clusters WHERE patient_id = cluster_id
    UNION ALL SELECT 'appointments', appointment_id, patient_id FROM appointments
    UNION ALL SELECT 'admissions', admission_id, patient_id FROM admissions
)
SELECT table_name, row_id, coalesce(cluster_id, s.patient_id) AS patient_id, s.patient_id AS previous_patient_id
FROM stored s LEFT JOIN clusters c ON c.patient_id = s.patient_id
