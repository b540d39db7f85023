SELECT date_trunc('hour', event_time) AS window_start, department_id, count(*) AS event_count,
       count(*) FILTER (change_kind = 'insert') AS booked_count,
       count(*) FILTER (change_kind = 'update' AND status = 'Completada') AS completed_count,
       count(*) FILTER (change_kind = 'update' AND status = 'Cancelada') AS cancelled_count
FROM (SELECT DISTINCT * FROM appointment_feed WHERE change_kind IN ('insert', 'update')) JOIN doctors USING (doctor_id)
GROUP BY window_start, department_id
