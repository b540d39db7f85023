SELECT room_type, sum(daily_rate) AS total_rate
FROM admissions JOIN rooms USING (room_id)
WHERE admission_date >= TIMESTAMP '2023-01-01'
GROUP BY room_type
