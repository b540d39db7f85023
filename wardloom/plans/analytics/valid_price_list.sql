-- Price-list entries that describe a valid room, each once and rounded to cents.
SELECT DISTINCT change_id, changed_at, room_number, room_type, round(daily_rate, 2)::DECIMAL(10, 2) AS daily_rate
FROM room_changes
WHERE length(room_number) <= 10 AND room_type IN ('General', 'UCI', 'Privada')
  AND round(room_changes.daily_rate, 2) BETWEEN 0 AND 99999999.99
