WITH winners AS (
    SELECT DISTINCT ON (dni) * EXCLUDE (row_id, patient_id) FROM staged_patients WHERE {{valid_person}} ORDER BY row_id DESC
)
SELECT *, 'unchanged' AS outcome FROM patients ANTI JOIN winners USING (dni)
UNION ALL
SELECT p.patient_id, w.*,
       if((w.first_name, w.last_name, w.birth_date, w.gender, w.email)
          IS DISTINCT FROM (p.first_name, p.last_name, p.birth_date, p.gender, p.email), 'updated', 'unchanged')
FROM winners w JOIN patients p ON p.dni = w.dni
UNION ALL
SELECT (SELECT coalesce(max(patient_id), 0) FROM patients) + row_number() OVER (ORDER BY dni), *, 'inserted'
FROM winners ANTI JOIN patients USING (dni)
