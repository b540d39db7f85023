SELECT v.appointment_id, v.patient_id, v.date_time, v.status, count(*) AS stay_count
FROM appointments v
JOIN admissions s
  ON s.patient_id = v.patient_id AND s.admission_date <= v.date_time
 AND v.date_time < coalesce(s.discharge_date, TIMESTAMP 'infinity')
GROUP BY ALL
