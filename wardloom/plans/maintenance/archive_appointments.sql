SELECT *,
       if(date_time < TIMESTAMP '2023-04-01' AND status IN ('Completada', 'Cancelada'), 'archive', 'live') AS stored_in,
       if(stored_in = 'archive', TIMESTAMP '2023-11-01', NULL) AS archived_at
FROM appointments
