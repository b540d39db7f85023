SELECT a.* REPLACE (if(status = 'Programada' AND location = 'Edificio C', 'Cancelada', status) AS status)
FROM appointments a LEFT JOIN doctors USING (doctor_id) LEFT JOIN departments USING (department_id)
