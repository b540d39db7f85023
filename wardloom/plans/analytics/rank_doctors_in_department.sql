SELECT *, rank() OVER (PARTITION BY department_id ORDER BY completed_count DESC) AS doctor_rank
FROM (SELECT doctor_id, department_id, count(*) FILTER (status = 'Completada') AS completed_count
      FROM doctors LEFT JOIN appointments USING (doctor_id)
      GROUP BY ALL)
