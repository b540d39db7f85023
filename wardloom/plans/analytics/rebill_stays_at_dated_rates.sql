SELECT DISTINCT ON (admission_id)
       admission_id, days::INTEGER AS billed_days, change_id, coalesce(e.daily_rate, s.daily_rate) AS dated_rate,
       (days * dated_rate)::DECIMAL(38, 2) AS dated_amount, amount::DECIMAL(38, 2) AS current_amount
FROM ({{billed_stays}}) s
LEFT JOIN ({{valid_price_list}}) e ON e.room_number = s.room_number AND e.changed_at <= s.admission_date
ORDER BY changed_at DESC, change_id DESC
