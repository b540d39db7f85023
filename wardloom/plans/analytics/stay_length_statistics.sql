WITH lengths AS (
    SELECT department_id, room_type,
           list_sort(list((epoch_us(discharge_date) - epoch_us(admission_date)) / 3600e6)) AS hours
    FROM admissions JOIN rooms USING (room_id) JOIN doctors USING (doctor_id)
    WHERE discharge_date >= admission_date
    GROUP BY ALL
)
SELECT department_id, room_type, len(hours) AS stay_count, list_avg(hours) AS mean_hours,
       hours[(stay_count + 1) // 2] AS median_hours, hours[(9 * stay_count + 9) // 10] AS p90_hours,
       hours[-1] AS max_hours
FROM lengths
