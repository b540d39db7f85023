SELECT room_id, room_number, room_type,
       if(max(abs(raised)) OVER () < 100000000, raised, daily_rate)::DECIMAL(10, 2) AS daily_rate
FROM (SELECT *, round(daily_rate * CASE room_type WHEN 'UCI' THEN 1.15 WHEN 'Privada' THEN 1.10 ELSE 1.05 END, 2) AS raised
      FROM rooms)
