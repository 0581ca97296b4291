-- Every state a booking has had: the one in the bookings table, if it is the only one there, then those delivered.
WITH b AS (
    SELECT DISTINCT upper(trim(booking_id)) AS booking_id, check_in_date, checkout_date, trim(booking_status) AS booking_status, revenue_realized
    FROM fact_bookings WHERE trim(booking_id) != ''
),
states AS (
    SELECT *, NULL::TIMESTAMPTZ AS valid_from, NULL AS source_file, NULL AS line_no FROM b WHERE booking_id IN (SELECT booking_id FROM b GROUP BY 1 HAVING count(*) = 1)
    UNION ALL
    SELECT booking_id, check_in_date, checkout_date, booking_status, revenue_realized, received_at, source_file, line_no FROM {{ingest_booking_extract}} WHERE valid
),
marked AS (
    SELECT *, row_number() OVER w AS k, lag(row(check_in_date, checkout_date, lower(booking_status), revenue_realized)) OVER w AS before
    FROM states WINDOW w AS (PARTITION BY booking_id ORDER BY valid_from NULLS FIRST, source_file, line_no)
),
kept AS (SELECT * FROM marked WHERE k = 1 OR before IS DISTINCT FROM row(check_in_date, checkout_date, lower(booking_status), revenue_realized))
SELECT booking_id, CAST(row_number() OVER w AS INTEGER) AS version, check_in_date, checkout_date, booking_status, revenue_realized, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(k) OVER w IS NULL AS is_current
FROM kept WINDOW w AS (PARTITION BY booking_id ORDER BY k)
