SELECT * REPLACE (
    coalesce((SELECT arg_max(n.discharge_date, row_id) FROM staged_admissions n
              WHERE n.admission_id = s.admission_id AND n.discharge_date IS NOT NULL
                AND (s.admission_date IS NULL OR n.discharge_date >= s.admission_date)),
             s.discharge_date) AS discharge_date)
FROM admissions s
