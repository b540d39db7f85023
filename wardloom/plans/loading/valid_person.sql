dni IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND birth_date IS NOT NULL
AND length(dni) <= 20 AND length(first_name) <= 50 AND length(last_name) <= 50
AND (gender IS NULL OR gender IN ('M', 'F', 'O')) AND (email IS NULL OR length(email) <= 100)
