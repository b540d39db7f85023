WITH due_doctors AS (
    SELECT doctor_id, department_id FROM doctors JOIN departments USING (department_id) WHERE NOT is_active
)
SELECT 'departments' AS parent_table, department_id AS parent_id, 'fk_doctor_dept' AS constraint_name,
       count(*) AS child_count
FROM due_doctors GROUP BY department_id
UNION ALL
SELECT 'doctors', doctor_id, 'fk_app_doctor', count(*) FROM due_doctors JOIN appointments USING (doctor_id) GROUP BY 2
UNION ALL
SELECT 'doctors', doctor_id, 'fk_adm_doctor', count(*) FROM due_doctors JOIN admissions USING (doctor_id) GROUP BY 2
