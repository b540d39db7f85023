WITH RECURSIVE folded AS (
    SELECT patient_id, birth_date, nullif(translate(lower(dni), ' -', ''), '') AS dni,
           nullif(lower(trim(email, ' ')), '') AS email, nullif(lower(trim(first_name, ' ')), '') AS first_name,
           nullif(lower(trim(last_name, ' ')), '') AS last_name
    FROM patients
), links (a, b) AS MATERIALIZED (
    SELECT x.patient_id, y.patient_id FROM folded x JOIN folded y USING (dni)
    UNION SELECT x.patient_id, y.patient_id FROM folded x JOIN folded y USING (birth_date, email)
    UNION SELECT x.patient_id, y.patient_id FROM folded x JOIN folded y USING (birth_date, first_name, last_name)
), reachable (patient_id, other_id) AS (
    SELECT patient_id, patient_id FROM patients
    UNION
    SELECT patient_id, b FROM reachable JOIN links ON a = other_id
)
SELECT patient_id, min(other_id) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY patient_id
