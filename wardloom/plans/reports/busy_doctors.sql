SELECT first_name, last_name, license_number, total_citas_completadas
FROM doctors
JOIN (SELECT doctor_id, count(*) AS total_citas_completadas
      FROM appointments WHERE status = 'Completada' GROUP BY doctor_id) USING (doctor_id)
WHERE total_citas_completadas > 1700
