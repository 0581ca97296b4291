-- Every inventory cell with hotel, calendar and room attributes where they exist.
SELECT i.property_id, i.check_in_date, rtrim(i.room_category) AS room_category, i.successful_bookings, i.capacity,
       rtrim(h.property_name) AS property_name, rtrim(h.category) AS category, rtrim(h.city) AS city,
       d.mmm_yy, d.week_no, d.day_type, r.room_class
FROM fact_aggregated_bookings i
LEFT JOIN dim_hotels h ON h.property_id = i.property_id
LEFT JOIN dim_date d ON d.date = i.check_in_date
LEFT JOIN dim_rooms r ON rtrim(r.room_id) = rtrim(i.room_category)
