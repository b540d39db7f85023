SELECT DISTINCT ON (s.admission_id)
       s.admission_id, s.patient_id, v.appointment_id, v.date_time AS visit_time,
       v.doctor_id = s.doctor_id AS same_doctor
FROM admissions s
LEFT JOIN (FROM appointments WHERE status = 'Completada') v
  ON v.patient_id = s.patient_id AND v.date_time <= s.admission_date
ORDER BY v.date_time DESC, v.appointment_id
