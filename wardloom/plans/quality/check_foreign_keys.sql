SELECT *
FROM (SELECT row_id, 'fk_adm_patient' AS constraint_name, patient_id AS missing_id
      FROM staged_admissions ANTI JOIN patients USING (patient_id)
      UNION ALL
      SELECT row_id, 'fk_adm_room', room_id FROM staged_admissions ANTI JOIN rooms USING (room_id)
      UNION ALL
      SELECT row_id, 'fk_adm_doctor', doctor_id FROM staged_admissions ANTI JOIN doctors USING (doctor_id))
WHERE missing_id IS NOT NULL
