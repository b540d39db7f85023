SELECT patient_id, email,
       CASE WHEN contains(email, '@') THEN regexp_replace(email, '^[^@]*@', '') END AS dominio
FROM patients
