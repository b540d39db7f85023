WITH latest AS (
    SELECT DISTINCT ON (room_number) * FROM ({{../analytics/valid_price_list}}) ORDER BY changed_at DESC, change_id DESC
)
SELECT coalesce(r.room_id, (SELECT coalesce(max(room_id), 0) FROM rooms)
                           + row_number() OVER (PARTITION BY r.room_id ORDER BY room_number)) AS room_id,
       room_number, coalesce(l.room_type, r.room_type) AS room_type, coalesce(l.daily_rate, r.daily_rate) AS daily_rate,
       CASE WHEN r.room_id IS NULL THEN 'inserted' WHEN change_id IS NULL THEN 'untouched' ELSE 'updated' END AS outcome
FROM rooms r FULL JOIN latest l USING (room_number)
