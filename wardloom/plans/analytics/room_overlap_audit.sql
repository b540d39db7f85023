WITH stays AS (
    SELECT admission_id, room_id, admission_date AS starts, coalesce(discharge_date, TIMESTAMP '2023-11-01') AS ends
    FROM admissions
    WHERE ends > starts
)
SELECT a.admission_id, a.room_id, count(*) AS overlap_count
FROM stays a
JOIN stays b ON a.room_id = b.room_id AND a.admission_id <> b.admission_id AND a.starts < b.ends AND b.starts < a.ends
GROUP BY ALL
