SELECT row_id, total_stays, CAST(adults + children + babies AS INTEGER) AS total_guests,
       CASE WHEN coalesce(children, 0) + coalesce(babies, 0) > 0 THEN 1 ELSE 0 END AS has_children_or_babies,
       CASE WHEN booking_changes > 0 THEN 1 ELSE 0 END AS has_booking_changes,
       CASE WHEN total_of_special_requests > 0 THEN 1 ELSE 0 END AS has_special_requests,
       CASE WHEN required_car_parking_spaces > 0 THEN 1 ELSE 0 END AS has_car_parking_request,
       CASE WHEN reserved_room_type IS NOT DISTINCT FROM assigned_room_type THEN 1 ELSE 0 END AS room_type_matched,
       CASE WHEN lead_time < 0 THEN NULL WHEN lead_time <= 7 THEN '0-7' WHEN lead_time <= 30 THEN '8-30'
            WHEN lead_time <= 90 THEN '31-90' WHEN lead_time <= 180 THEN '91-180'
            WHEN lead_time > 180 THEN '181+' END AS lead_time_group,
       CASE WHEN total_of_special_requests >= 5 THEN '5+' ELSE CAST(total_of_special_requests AS VARCHAR) END AS special_request_group
FROM cleaned
