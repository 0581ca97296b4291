-- Per booking row: lead time, flags, lead buckets, leakage, months, rating bucket and derived day type.
WITH b AS (SELECT *, CAST(check_in_date - booking_date AS INTEGER) AS lead FROM fact_bookings)
SELECT booking_id, lead AS lead_time, CASE WHEN lead <= 1 THEN 1 ELSE 0 END AS last_minute,
       coalesce(rtrim(booking_status) = 'Cancelled', false) AS cancel_exact,
       coalesce(lower(booking_status) LIKE '%cancelled%', false) AS cancel_contains_cancelled,
       coalesce(lower(booking_status) LIKE '%cancel%', false) AS cancel_contains_cancel,
       CASE WHEN lead <= 2 THEN '0-2 days' WHEN lead <= 7 THEN '3-7 days' ELSE '8+ days' END AS three_band,
       CASE WHEN lead <= 2 THEN '0-2' WHEN lead <= 7 THEN '3-7' WHEN lead <= 14 THEN '8-14' ELSE '15+' END AS four_band,
       CASE WHEN lead <= 2 THEN '0-2 days' WHEN lead <= 7 THEN '3-7 days' WHEN lead <= 14 THEN '8-14 days'
            WHEN lead <= 30 THEN '15-30 days' ELSE '31+ days' END AS five_band,
       CASE WHEN lead < 0 THEN 'Invalid' WHEN lead <= 3 THEN '0-3 days' WHEN lead <= 7 THEN '4-7 days'
            WHEN lead <= 14 THEN '8-14 days' WHEN lead <= 30 THEN '15-30 days' ELSE '30+ days' END AS validated,
       revenue_generated - revenue_realized AS revenue_leakage,
       CASE WHEN revenue_generated <> 0 THEN 100 * (revenue_generated - revenue_realized) / revenue_generated END AS leakage_percent,
       CAST(date_trunc('month', booking_date) AS DATE) AS booking_month,
       CAST(date_trunc('month', check_in_date) AS DATE) AS checkin_month,
       CASE WHEN ratings_given > 0 AND ratings_given <= 2 THEN 'Low' WHEN ratings_given > 2 AND ratings_given <= 4 THEN 'Medium'
            WHEN ratings_given > 4 AND ratings_given <= 5 THEN 'High' END AS rating_bucket,
       CASE WHEN dayofweek(check_in_date) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS derived_day_type
FROM b
