-- Frequency of each raw value of booking_status, booking_platform and room_category.
SELECT column_name, raw_value, lower(trim(raw_value)) AS normalized, count(*) AS rows
FROM (
    SELECT 'booking_status' AS column_name, booking_status AS raw_value FROM fact_bookings
    UNION ALL SELECT 'booking_platform', booking_platform FROM fact_bookings
    UNION ALL SELECT 'room_category', room_category FROM fact_bookings
) GROUP BY ALL
