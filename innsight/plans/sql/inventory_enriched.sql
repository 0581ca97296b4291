-- Inventory cells inner-joined to the calendar and the room types.
SELECT i.property_id, i.check_in_date, rtrim(i.room_category) AS room_category, i.successful_bookings, i.capacity,
       d.date, d.mmm_yy, d.week_no, d.day_type, r.room_id, r.room_class
FROM fact_aggregated_bookings i
JOIN dim_date d ON d.date = i.check_in_date
JOIN dim_rooms r ON rtrim(r.room_id) = rtrim(i.room_category)
