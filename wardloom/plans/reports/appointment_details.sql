SELECT a.appointment_id, p.first_name AS nombre_paciente, p.last_name AS apellido_paciente,
       a.date_time AS fecha_cita, a.status AS estado, d.first_name AS nombre_doctor, d.last_name AS apellido_doctor
FROM appointments a JOIN patients p USING (patient_id) JOIN doctors d USING (doctor_id)
