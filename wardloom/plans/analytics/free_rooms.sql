SELECT *,
       (SELECT max(discharge_date) FROM admissions s
        WHERE s.room_id = rooms.room_id AND discharge_date <= TIMESTAMP '2023-11-01') AS free_since
FROM rooms
WHERE room_id NOT IN (
    SELECT room_id FROM admissions
    WHERE (admission_date IS NULL OR admission_date <= TIMESTAMP '2023-11-01')
      AND (discharge_date IS NULL OR discharge_date > TIMESTAMP '2023-11-01'))
