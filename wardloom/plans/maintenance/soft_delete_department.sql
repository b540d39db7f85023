SELECT * FROM departments WHERE is_active AND department_id <> 10
