-- Bookings in one spelling, equal rows joined, with what is wrong about each.
WITH c AS (
    SELECT DISTINCT upper(trim(booking_id)) AS booking_id, property_id, booking_date, check_in_date, checkout_date, no_guests, upper(trim(room_category)) AS room_category,
           lower(trim(booking_platform)) AS booking_platform, ratings_given,
           CASE WHEN booking_status ILIKE '%cancel%' THEN 'Cancelled' WHEN lower(trim(booking_status)) = 'checked out' THEN 'Checked Out'
                WHEN lower(trim(booking_status)) = 'no show' THEN 'No Show' ELSE trim(booking_status) END AS booking_status,
           revenue_generated, revenue_realized, user_id
    FROM fact_bookings
)
SELECT *, concat_ws(',', CASE WHEN coalesce(booking_id, '') = '' THEN 'no_id' END,
                    CASE WHEN booking_id != '' AND count(*) OVER (PARTITION BY booking_id) > 1 THEN 'conflict' END,
                    CASE WHEN booking_date > check_in_date OR checkout_date <= check_in_date THEN 'dates' END,
                    CASE WHEN no_guests < 1 THEN 'guests' END, CASE WHEN ratings_given <= 0 OR ratings_given > 5 THEN 'rating' END,
                    CASE WHEN revenue_realized > revenue_generated THEN 'revenue' END) AS issues
FROM c
