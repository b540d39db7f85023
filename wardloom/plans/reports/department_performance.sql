WITH totals AS (
    SELECT *,
           (SELECT count(*) FROM appointments JOIN doctors USING (doctor_id)
            WHERE doctors.department_id = departments.department_id AND status = 'Completada') AS completed,
           (SELECT sum((epoch_us(discharge_date) - epoch_us(admission_date)) // 86400000000 * daily_rate)
            FROM admissions JOIN rooms USING (room_id) JOIN doctors USING (doctor_id)
            WHERE doctors.department_id = departments.department_id) AS revenue
    FROM departments
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY revenue DESC NULLS LAST, department_id)::INTEGER AS sort_position,
           (abs(coalesce(revenue, 0)) * 100)::BIGINT AS cents
    FROM totals
)
SELECT sort_position, name AS departamento, location AS ubicacion, completed AS citas_atendidas,
       concat('$', if(revenue < 0, '-', ''), if(cents >= 100, format('{:,}', cents // 100), ''),
              format('.{:02d}', cents % 100)) AS facturacion_estancias
FROM ranked
WHERE sort_position <= 15
