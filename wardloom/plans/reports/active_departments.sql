SELECT department_id, name, location, is_active FROM departments WHERE is_active
