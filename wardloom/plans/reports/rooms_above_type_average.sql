SELECT room_number, room_type, daily_rate
FROM rooms
WINDOW same_type AS (PARTITION BY room_type)
QUALIFY daily_rate * count(*) OVER same_type > sum(daily_rate) OVER same_type
