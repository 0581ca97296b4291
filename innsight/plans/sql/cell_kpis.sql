-- One row per inventory row with the realized revenue of its bookings and the cell ratios.
WITH booked AS (
    SELECT property_id, check_in_date, rtrim(room_category) AS room_category,
           sum(revenue_realized) AS rev
    FROM fact_bookings
    GROUP BY ALL
)
SELECT i.property_id, i.check_in_date, rtrim(i.room_category) AS room_category,
       i.successful_bookings, i.capacity,
       CAST(coalesce(b.rev, 0) AS BIGINT) AS realized_rev,
       CASE WHEN i.capacity > 0 THEN i.successful_bookings / i.capacity END AS occupancy,
       CASE WHEN i.successful_bookings > 0 THEN coalesce(b.rev, 0) / i.successful_bookings END AS adr,
       CASE WHEN i.capacity > 0 THEN coalesce(b.rev, 0) / i.capacity END AS revpar
FROM fact_aggregated_bookings i
LEFT JOIN booked b
  ON b.property_id = i.property_id AND b.check_in_date = i.check_in_date
 AND b.room_category = rtrim(i.room_category)
