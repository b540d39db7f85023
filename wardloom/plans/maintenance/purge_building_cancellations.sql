SELECT a.*
FROM appointments a LEFT JOIN doctors USING (doctor_id) LEFT JOIN departments USING (department_id)
WHERE (status = 'Cancelada' AND location = 'Edificio D') IS NOT TRUE
