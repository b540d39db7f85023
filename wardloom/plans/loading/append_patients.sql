WITH taken AS (
    SELECT row_id, dni, ({{valid_person}}) AS is_valid FROM staged_patients WHERE patient_id IS NULL
), vetted AS (
    SELECT row_id, dni,
           CASE WHEN NOT is_valid THEN 'invalid'
                WHEN dni IN (SELECT dni FROM patients)
                  OR EXISTS (FROM taken e WHERE e.is_valid AND e.dni = t.dni AND e.row_id < t.row_id) THEN 'duplicate'
                ELSE 'appended' END AS outcome
    FROM taken t
)
SELECT *,
       if(outcome = 'appended', (SELECT coalesce(max(patient_id), 0) FROM patients)
                                + row_number() OVER (PARTITION BY outcome ORDER BY row_id), NULL) AS patient_id
FROM vetted
