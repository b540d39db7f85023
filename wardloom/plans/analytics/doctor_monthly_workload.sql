WITH months AS (
    SELECT doctor_id, date_trunc('month', date_time)::DATE AS month_start,
           count(*) FILTER (status = 'Programada') AS scheduled_count,
           count(*) FILTER (status = 'Completada') AS completed_count,
           count(*) FILTER (status = 'Cancelada') AS cancelled_count,
           count(*) - scheduled_count - completed_count - cancelled_count AS other_count,
           count(*) AS total_count
    FROM appointments
    GROUP BY doctor_id, month_start
)
SELECT m.*, m.total_count - coalesce(previous.total_count, 0) AS change_from_previous,
       (sum(m.total_count) OVER (PARTITION BY m.doctor_id ORDER BY m.month_start))::BIGINT AS running_total
FROM months m
LEFT JOIN months previous
  ON previous.doctor_id = m.doctor_id AND previous.month_start + INTERVAL 1 MONTH = m.month_start
