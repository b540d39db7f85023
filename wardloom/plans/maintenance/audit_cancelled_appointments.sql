SELECT row_number() OVER (ORDER BY appointment_id) AS audit_id, appointment_id AS original_appt_id,
       TIMESTAMP '2023-11-01' AS cancel_date, patient_full_name, doctor_full_name, date_time AS scheduled_date
FROM appointments
JOIN (SELECT patient_id, first_name || ' ' || last_name AS patient_full_name FROM patients) USING (patient_id)
JOIN (SELECT doctor_id, first_name || ' ' || last_name AS doctor_full_name FROM doctors) USING (doctor_id)
WHERE status = 'Cancelada' AND date_time < TIMESTAMP '2023-06-01'
  AND length(patient_full_name) <= 100 AND length(doctor_full_name) <= 100
