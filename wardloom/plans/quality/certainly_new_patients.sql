SELECT * FROM staged_patients s
WHERE NOT EXISTS (
    FROM patients p
    WHERE (p.last_name = s.last_name AND p.birth_date = s.birth_date AND p.gender = s.gender AND p.email = s.email)
          IS NOT FALSE)
