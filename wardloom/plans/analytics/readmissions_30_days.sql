SELECT DISTINCT ON (s.admission_id)
       s.admission_id, s.patient_id, n.admission_id AS next_admission_id,
       ((epoch_us(n.admission_date) - epoch_us(s.discharge_date)) // 86400000000)::INTEGER AS days_to_next,
       coalesce(n.admission_date <= s.discharge_date + INTERVAL 720 HOURS, false) AS readmitted
FROM admissions s
LEFT JOIN admissions n ON n.patient_id = s.patient_id AND n.admission_date > s.discharge_date
WHERE s.discharge_date >= s.admission_date
ORDER BY n.admission_date, n.admission_id
