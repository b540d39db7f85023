SELECT appointment_id, first_name, last_name, date_time AS fecha_cita, status,
       row_number() OVER (PARTITION BY patient_id ORDER BY date_time DESC, appointment_id) AS orden_cita
FROM appointments JOIN patients USING (patient_id)
