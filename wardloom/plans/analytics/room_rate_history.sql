WITH entries AS (
    SELECT DISTINCT ON (room_number, changed_at) * FROM ({{valid_price_list}}) ORDER BY change_id DESC
), real_changes AS (
    FROM entries
    QUALIFY lag((room_type, daily_rate)) OVER (PARTITION BY room_number ORDER BY changed_at)
            IS DISTINCT FROM (room_type, daily_rate)
)
SELECT room_number, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY room_number ORDER BY changed_at) AS valid_to, room_type, daily_rate
FROM real_changes
