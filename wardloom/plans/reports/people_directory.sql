SELECT *, row_number() OVER (ORDER BY last_name, first_name, tipo_persona) AS sort_position
FROM (SELECT first_name, last_name, 'Doctor' AS tipo_persona FROM doctors
      UNION
      SELECT first_name, last_name, 'Paciente' FROM patients)
