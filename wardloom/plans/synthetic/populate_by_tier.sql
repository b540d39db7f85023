WITH sizes (table_name, rows_before, leve, moderado, masivo) AS (
    VALUES ('departments', (SELECT count(*) FROM departments), 10, 20, 50),
           ('rooms', (SELECT count(*) FROM rooms), 20, 100, 500),
           ('doctors', (SELECT count(*) FROM doctors), 15, 50, 200),
           ('patients', (SELECT count(*) FROM patients), 50, 5000, 100000),
           ('appointments', (SELECT count(*) FROM appointments), 100, 15000, 1000000),
           ('admissions', (SELECT count(*) FROM admissions), 30, 2000, 200000)
)
SELECT setting, table_name, rows_before,
       (CASE setting WHEN 'moderado' THEN moderado WHEN 'masivo' THEN masivo ELSE leve END)::BIGINT AS row_count,
       1::BIGINT AS min_id, row_count AS max_id, 0::BIGINT AS violations
FROM sizes, unnest(['leve', 'moderado', 'masivo', 'otro']) settings (setting)
