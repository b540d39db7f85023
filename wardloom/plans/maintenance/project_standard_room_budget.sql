SELECT row_number() OVER (ORDER BY room_id) AS projection_id, room_number, daily_rate AS base_rate,
       tax::DECIMAL(10, 2) AS tax_amount, (daily_rate + tax)::DECIMAL(10, 2) AS total_estimated
FROM (SELECT *, round(daily_rate * 0.16, 2) AS tax FROM rooms)
WHERE abs(daily_rate + tax) < 100000000
