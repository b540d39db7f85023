SELECT (3 - grouping(location) - grouping(department_id) - grouping(room_type))::INTEGER AS detail_level,
       location, department_id, room_type, count(*) AS stay_count, sum(days)::BIGINT AS billed_days,
       sum(amount) AS revenue
FROM ({{billed_stays}}) JOIN doctors USING (doctor_id) JOIN departments USING (department_id)
GROUP BY ROLLUP (location, department_id, room_type)
HAVING stay_count > 0
