SELECT room_number, room_id, daily_rate FROM rooms WHERE room_number IN (SELECT room_number FROM intake_requests)
