SELECT word, count(DISTINCT admission_id) AS admission_estimate
FROM (SELECT admission_id, unnest(regexp_extract_all(lower(diagnosis), '[\p{L}\p{M}]+')) AS word FROM admissions)
GROUP BY word
HAVING 100 * admission_estimate >= (SELECT count(*) FROM admissions)
