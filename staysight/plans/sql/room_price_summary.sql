SELECT reserved_room_type, count(*) AS booking_count, avg(is_canceled) AS cancellation_rate, avg(adr) AS avg_adr
FROM cleaned GROUP BY reserved_room_type ORDER BY booking_count DESC, reserved_room_type NULLS FIRST
