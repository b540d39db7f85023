SELECT row_id,
       (SELECT coalesce(max(admission_id), 0) FROM admissions) + row_number() OVER (ORDER BY row_id) AS admission_id,
       starts AS admission_date, ends AS discharge_date, diagnosis, patient_id, room_id, doctor_id
FROM (SELECT *, if(list_contains(omitted_columns, 'admission_date'), received_at, admission_date) AS starts,
             if(list_contains(omitted_columns, 'discharge_date'), NULL, discharge_date) AS ends
      FROM staged_admissions WHERE admission_id IS NULL)
SEMI JOIN patients USING (patient_id) SEMI JOIN rooms USING (room_id) SEMI JOIN doctors USING (doctor_id)
WHERE diagnosis IS NOT NULL AND (ends < starts) IS NOT TRUE
