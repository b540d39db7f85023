WITH RECURSIVE stays AS (
    SELECT patient_id, room_id, admission_date AS starts, coalesce(discharge_date, TIMESTAMP '2023-11-01') AS ends
    FROM admissions
    WHERE ends > starts
), contacts AS MATERIALIZED (
    SELECT DISTINCT x.patient_id AS a, y.patient_id AS b
    FROM stays x JOIN stays y ON x.room_id = y.room_id AND x.starts < y.ends AND y.starts < x.ends
), reached (patient_id, hops, source_patient_id) USING KEY (patient_id) AS (
    SELECT DISTINCT patient_id, 0, patient_id FROM admissions WHERE contains(lower(diagnosis), 'aislamiento')
    UNION ALL
    SELECT b, min(hops) + 1, min(source_patient_id)
    FROM reached JOIN contacts ON a = patient_id
    WHERE b NOT IN (SELECT patient_id FROM recurring.reached)
    GROUP BY b
)
SELECT * FROM reached
