WITH in_year AS (
    SELECT date_time FROM appointments
    WHERE date_time >= TIMESTAMP '2023-01-01' AND date_time <= TIMESTAMP '2023-12-31'
)
SELECT month(date_time)::INTEGER AS numero_mes, monthname(date_time) AS mes, count(*) AS total_citas,
       ((100000 * count(*) // (SELECT count(*) FROM in_year) + 5) // 10 * 0.01)::DECIMAL(5, 2) AS porcentaje_anual
FROM in_year
GROUP BY numero_mes, mes
