SELECT doctor_id, date_time, count(*) AS appointment_count, count(DISTINCT patient_id) AS patient_count,
       min(appointment_id) AS first_appointment_id
FROM appointments
WHERE status IS DISTINCT FROM 'Cancelada'
GROUP BY doctor_id, date_time
HAVING patient_count > 1
