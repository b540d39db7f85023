SELECT admission_id, patient_id, diagnosis,
       len(list_filter(words, lambda word: word IN ('fractura', 'fiebre')))::INTEGER AS match_count
FROM (SELECT *, regexp_extract_all(lower(diagnosis), '[\p{L}\p{M}]+') AS words FROM admissions)
WHERE list_has_all(words, ['fractura', 'fiebre'])
