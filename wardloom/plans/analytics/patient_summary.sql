WITH visits AS (
    SELECT patient_id, count(*) AS booked, count(*) FILTER (status = 'Cancelada') AS cancelled
    FROM appointments GROUP BY patient_id
), latest AS (
    SELECT DISTINCT ON (patient_id) patient_id, date_time, doctor_id
    FROM appointments WHERE status = 'Completada'
    ORDER BY date_time DESC, appointment_id
), stays AS (
    SELECT patient_id, count(*) AS admitted, count(*) - count(discharge_date) AS still_open
    FROM admissions GROUP BY patient_id
), bills AS (
    SELECT patient_id, sum(amount) AS amount FROM ({{billed_stays}}) GROUP BY patient_id
)
SELECT patient_id, coalesce(booked, 0) AS appointment_count, coalesce(cancelled, 0) AS cancelled_count,
       date_time AS last_visit, doctor_id AS last_doctor_id, coalesce(admitted, 0) AS admission_count,
       coalesce(still_open, 0) AS open_stay_count, coalesce(amount, 0) AS billed
FROM patients
LEFT JOIN visits USING (patient_id) LEFT JOIN latest USING (patient_id)
LEFT JOIN stays USING (patient_id) LEFT JOIN bills USING (patient_id)
