WITH stays AS (
    SELECT patient_id, admission_date AS starts, coalesce(discharge_date, TIMESTAMP '2023-11-01') AS ends,
           discharge_date IS NULL AS is_open
    FROM admissions
    WHERE ends >= starts
), openings AS (
    -- An episode opens at a start that no earlier stay reaches.
    SELECT DISTINCT patient_id, starts AS episode_start
    FROM stays s
    WHERE NOT EXISTS (FROM stays e WHERE e.patient_id = s.patient_id AND e.starts < s.starts AND e.ends >= s.starts)
)
SELECT s.patient_id, episode_start, max(ends) AS episode_end, count(*) AS stay_count, bool_or(is_open) AS is_open
FROM stays s ASOF JOIN openings o ON s.patient_id = o.patient_id AND s.starts >= o.episode_start
GROUP BY ALL
