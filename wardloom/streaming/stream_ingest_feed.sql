SELECT DISTINCT *, received_at > event_time + INTERVAL 1 HOUR AS is_late
FROM appointment_feed
WHERE change_kind = 'delete'
   OR change_kind IN ('insert', 'update') AND date_time IS NOT NULL
      AND (status IS NULL OR status IN ('Programada', 'Completada', 'Cancelada'))
      AND patient_id IN (SELECT patient_id FROM patients) AND doctor_id IN (SELECT doctor_id FROM doctors)
