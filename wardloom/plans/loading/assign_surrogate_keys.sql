SELECT row_id,
       coalesce(s.admission_id,
                (SELECT coalesce(max(admission_id), 0)
                 FROM (SELECT admission_id FROM admissions UNION ALL SELECT admission_id FROM staged_admissions))
                + row_number() OVER (PARTITION BY s.admission_id ORDER BY row_id)) AS admission_id,
       s.admission_id IS NULL AS assigned
FROM staged_admissions s
