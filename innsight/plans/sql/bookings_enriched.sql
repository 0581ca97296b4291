-- Every booking row with hotel, room and calendar attributes where they exist.
SELECT rtrim(b.booking_id) AS booking_id, b.property_id, b.booking_date, b.check_in_date, b.checkout_date, b.no_guests,
       rtrim(b.room_category) AS room_category, rtrim(b.booking_platform) AS booking_platform, b.ratings_given,
       rtrim(b.booking_status) AS booking_status, b.revenue_generated, b.revenue_realized, b.user_id,
       rtrim(h.property_name) AS property_name, rtrim(h.category) AS category, rtrim(h.city) AS city,
       r.room_class, d.mmm_yy, d.week_no, d.day_type
FROM fact_bookings b
LEFT JOIN dim_hotels h ON h.property_id = b.property_id
LEFT JOIN dim_rooms r ON rtrim(r.room_id) = rtrim(b.room_category)
LEFT JOIN dim_date d ON d.date = b.check_in_date
