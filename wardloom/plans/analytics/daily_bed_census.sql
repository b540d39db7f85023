WITH midnights AS (
    SELECT *, unnest(generate_series(admission_date::DATE::TIMESTAMP,
                                     least(discharge_date, TIMESTAMP '2023-11-01'), INTERVAL 1 DAY)) AS midnight
    FROM admissions JOIN rooms USING (room_id)
)
SELECT midnight::DATE AS census_date, room_type, count(*) AS stay_count, count(DISTINCT room_id) AS rooms_in_use,
       rooms_in_use / any_value(room_count) AS occupancy
FROM midnights JOIN (SELECT room_type, count(*) AS room_count FROM rooms GROUP BY room_type) USING (room_type)
WHERE admission_date <= midnight AND (discharge_date IS NULL OR discharge_date > midnight)
GROUP BY census_date, room_type
