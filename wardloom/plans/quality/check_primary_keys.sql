SELECT table_name, if(key_value IS NULL, 'missing', 'repeated') AS kind, key_value, count(*) AS row_count,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM (SELECT 'staged_patients' AS table_name, patient_id AS key_value, row_id FROM staged_patients
      UNION ALL
      SELECT 'staged_admissions', admission_id, row_id FROM staged_admissions)
GROUP BY table_name, key_value
HAVING key_value IS NULL OR row_count > 1
