SELECT DISTINCT b.event_id AS booking_event_id, c.event_id AS cancel_event_id, appointment_id,
       b.event_time AS booked_at, c.event_time AS cancelled_at
FROM appointment_feed b JOIN appointment_feed c USING (appointment_id)
WHERE b.change_kind = 'insert' AND c.change_kind = 'update' AND c.status = 'Cancelada'
  AND c.event_time BETWEEN b.event_time AND b.event_time + INTERVAL 24 HOURS
