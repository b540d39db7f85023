SELECT patient_id, doctor_id FROM appointments EXCEPT SELECT patient_id, doctor_id FROM admissions
