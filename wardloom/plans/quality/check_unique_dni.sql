SELECT row_id, dni, count(*) OVER (PARTITION BY dni) AS staged_count, p.patient_id AS stored_patient_id,
       p.patient_id IS NOT NULL AND (s.patient_id IS NULL OR s.patient_id <> p.patient_id) AS held_by_other
FROM staged_patients s LEFT JOIN patients p USING (dni)
WHERE dni IS NOT NULL
QUALIFY staged_count > 1 OR held_by_other
