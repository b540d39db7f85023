SELECT department_id, date_trunc('month', discharge_date)::DATE AS month_start, count(*) AS stay_count,
       sum(days)::BIGINT AS billed_days, sum(amount) AS revenue
FROM ({{../plans/analytics/billed_stays}}) JOIN doctors USING (doctor_id)
GROUP BY department_id, month_start
