SELECT patient_id, first_name, last_name, birth_date,
       year(age(DATE '2023-11-01', birth_date))::INTEGER AS edad,
       CASE WHEN edad < 18 THEN 'Pediátrico' WHEN edad <= 65 THEN 'Adulto' ELSE 'Tercera Edad (Riesgo)' END AS grupo_etario
FROM patients
