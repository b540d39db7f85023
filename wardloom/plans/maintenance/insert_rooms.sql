WITH new_wing (position, room_number, room_type, daily_rate) AS (
    VALUES (1, 'F-101', 'General', 120.00), (2, 'F-102', 'General', 120.00), (3, 'F-103', 'Privada', 250.50),
           (4, 'F-104', 'UCI', 450.00), (5, 'F-105', 'UCI', 450.00)
)
SELECT * FROM rooms
UNION ALL
SELECT position + (SELECT coalesce(max(room_id), 0) FROM rooms), room_number, room_type, daily_rate
FROM new_wing
WHERE NOT EXISTS (FROM rooms JOIN new_wing USING (room_number))
