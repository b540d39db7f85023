-- Stays with both dates and a known room, billed for each complete 24 hours at the room's current rate.
SELECT *, (epoch_us(discharge_date) - epoch_us(admission_date)) // 86400000000 AS days, days * daily_rate AS amount
FROM admissions JOIN rooms USING (room_id)
WHERE admission_date IS NOT NULL AND discharge_date IS NOT NULL
