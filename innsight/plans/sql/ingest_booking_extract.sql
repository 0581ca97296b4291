-- Delivered lines parsed into typed bookings, with whether each line is valid.
WITH t AS (
    SELECT source_file, line_no, received_at,
           CASE WHEN trim(booking_id) IN ('', 'NA', 'NaN', 'NaT', 'n/a', '-') THEN NULL ELSE trim(booking_id) END AS booking_id,
           CASE WHEN trim(property_id) IN ('', 'NA', 'NaN', 'NaT', 'n/a', '-') THEN NULL ELSE trim(property_id) END AS property_id,
           CASE WHEN trim(booking_date) IN ('', 'NA', 'NaN', 'NaT', 'n/a', '-') THEN NULL ELSE trim(booking_date) END AS booking_date,
           CASE WHEN trim(check_in_date) IN ('', 'NA', 'NaN', 'NaT', 'n/a', '-') THEN NULL ELSE trim(check_in_date) END AS check_in_date,
           CASE WHEN trim(checkout_date) IN ('', 'NA', 'NaN', 'NaT', 'n/a', '-') THEN NULL ELSE trim(checkout_date) END AS checkout_date,
           CASE WHEN trim(no_guests) IN ('', 'NA', 'NaN', 'NaT', 'n/a', '-') THEN NULL ELSE trim(no_guests) END AS no_guests,
           CASE WHEN trim(room_category) IN ('', 'NA', 'NaN', 'NaT', 'n/a', '-') THEN NULL ELSE trim(room_category) END AS room_category,
           CASE WHEN trim(booking_platform) IN ('', 'NA', 'NaN', 'NaT', 'n/a', '-') THEN NULL ELSE trim(booking_platform) END AS booking_platform,
           CASE WHEN trim(ratings_given) IN ('', 'NA', 'NaN', 'NaT', 'n/a', '-') THEN NULL ELSE trim(ratings_given) END AS ratings_given,
           CASE WHEN trim(booking_status) IN ('', 'NA', 'NaN', 'NaT', 'n/a', '-') THEN NULL ELSE trim(booking_status) END AS booking_status,
           CASE WHEN trim(revenue_generated) IN ('', 'NA', 'NaN', 'NaT', 'n/a', '-') THEN NULL ELSE trim(revenue_generated) END AS revenue_generated,
           CASE WHEN trim(revenue_realized) IN ('', 'NA', 'NaN', 'NaT', 'n/a', '-') THEN NULL ELSE trim(revenue_realized) END AS revenue_realized,
           CASE WHEN trim(user_id) IN ('', 'NA', 'NaN', 'NaT', 'n/a', '-') THEN NULL ELSE trim(user_id) END AS user_id,
           
    FROM booking_extract
),
p AS (
    SELECT source_file, line_no, received_at,
           upper(booking_id) AS booking_id,
           CASE WHEN regexp_full_match(property_id, '[+-]?[0-9]+') THEN TRY_CAST(property_id AS BIGINT) END AS property_id,
           CAST(coalesce(try_strptime(booking_date, '%Y-%m-%d'), try_strptime(booking_date, '%d-%b-%y'), try_strptime(booking_date, '%d/%m/%Y')) AS DATE) AS booking_date,
           CAST(coalesce(try_strptime(check_in_date, '%Y-%m-%d'), try_strptime(check_in_date, '%d-%b-%y'), try_strptime(check_in_date, '%d/%m/%Y')) AS DATE) AS check_in_date,
           CAST(coalesce(try_strptime(checkout_date, '%Y-%m-%d'), try_strptime(checkout_date, '%d-%b-%y'), try_strptime(checkout_date, '%d/%m/%Y')) AS DATE) AS checkout_date,
           CASE WHEN regexp_full_match(no_guests, '[+-]?[0-9]+') THEN TRY_CAST(no_guests AS INTEGER) END AS no_guests,
           room_category, booking_platform,
           CASE WHEN regexp_full_match(ratings_given, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(ratings_given AS DECIMAL(10, 2)) END AS ratings_given,
           booking_status,
           CASE WHEN regexp_full_match(revenue_generated, '[+-]?[0-9]+') THEN TRY_CAST(revenue_generated AS INTEGER) END AS revenue_generated,
           CASE WHEN regexp_full_match(revenue_realized, '[+-]?[0-9]+') THEN TRY_CAST(revenue_realized AS INTEGER) END AS revenue_realized,
           CASE WHEN regexp_full_match(user_id, '[+-]?[0-9]+') THEN TRY_CAST(user_id AS BIGINT) END AS user_id,
           t AS raw
    FROM t
),
parsed AS (
    SELECT * EXCLUDE (raw),
           booking_id IS NOT NULL AND property_id IS NOT NULL AND check_in_date IS NOT NULL
           AND (raw.property_id IS NULL OR property_id IS NOT NULL)
           AND (raw.booking_date IS NULL OR booking_date IS NOT NULL)
           AND (raw.check_in_date IS NULL OR check_in_date IS NOT NULL)
           AND (raw.checkout_date IS NULL OR checkout_date IS NOT NULL)
           AND (raw.no_guests IS NULL OR no_guests IS NOT NULL)
           AND (raw.ratings_given IS NULL OR ratings_given IS NOT NULL)
           AND (raw.revenue_generated IS NULL OR revenue_generated IS NOT NULL)
           AND (raw.revenue_realized IS NULL OR revenue_realized IS NOT NULL)
           AND (raw.user_id IS NULL OR user_id IS NOT NULL) AS valid
    FROM p
)
SELECT * FROM parsed
