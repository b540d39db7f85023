SELECT * REPLACE (
    if(status = 'Programada' AND EXISTS (
           FROM admissions s JOIN rooms USING (room_id)
           WHERE s.patient_id = a.patient_id AND room_type = 'UCI' AND admission_date > TIMESTAMP '2023-10-01'),
       'Cancelada', status) AS status)
FROM appointments a
