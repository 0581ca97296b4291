-- Moves between the platforms of a guest's neighbouring bookings.
WITH b AS (
    SELECT DISTINCT user_id, booking_date, booking_id, lower(trim(booking_platform)) AS platform FROM fact_bookings
    WHERE user_id IS NOT NULL AND booking_date IS NOT NULL AND booking_id IS NOT NULL AND booking_platform IS NOT NULL
),
m AS (SELECT user_id, lag(platform) OVER (PARTITION BY user_id ORDER BY booking_date, booking_id, platform) AS from_platform, platform AS to_platform FROM b)
SELECT from_platform, to_platform, count(*) AS moves, count(DISTINCT user_id) AS guests, count(*) / sum(count(*)) OVER (PARTITION BY from_platform) AS share
FROM m WHERE from_platform IS NOT NULL GROUP BY 1, 2
