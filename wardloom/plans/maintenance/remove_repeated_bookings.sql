SELECT *, count(*) OVER copies - 1 AS copies_removed
FROM appointments
WINDOW copies AS (PARTITION BY patient_id, doctor_id, date_time, status)
QUALIFY appointment_id = min(appointment_id) OVER copies
