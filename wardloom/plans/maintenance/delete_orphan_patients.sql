SELECT *
FROM patients p
WHERE EXISTS (FROM appointments a WHERE a.patient_id = p.patient_id)
   OR EXISTS (FROM admissions s WHERE s.patient_id = p.patient_id)
