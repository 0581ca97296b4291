-- The bookings table with declared types and trailing blanks removed from its text columns.
SELECT rtrim(booking_id) AS booking_id, CAST(property_id AS BIGINT) AS property_id, booking_date, check_in_date, checkout_date,
       CAST(no_guests AS INTEGER) AS no_guests, rtrim(room_category) AS room_category, rtrim(booking_platform) AS booking_platform,
       CAST(ratings_given AS DECIMAL(10, 2)) AS ratings_given, rtrim(booking_status) AS booking_status,
       CAST(revenue_generated AS INTEGER) AS revenue_generated, CAST(revenue_realized AS INTEGER) AS revenue_realized,
       CAST(user_id AS BIGINT) AS user_id
FROM fact_bookings
