-- Cells whose number of bookings or realized revenue differs once the delivered lines are merged.
WITH both_tables AS (
    SELECT property_id, check_in_date, upper(trim(room_category)) AS room_category, revenue_realized, true AS before FROM fact_bookings
    UNION ALL
    SELECT property_id, check_in_date, upper(trim(room_category)), revenue_realized, false FROM {{upsert_booking_extract}}
),
cells AS (
    SELECT property_id, check_in_date, room_category, count(*) FILTER (WHERE before) AS bookings_before, count(*) FILTER (WHERE NOT before) AS bookings_after,
           CAST(coalesce(sum(revenue_realized) FILTER (WHERE before), 0) AS BIGINT) AS revenue_before,
           CAST(coalesce(sum(revenue_realized) FILTER (WHERE NOT before), 0) AS BIGINT) AS revenue_after
    FROM both_tables GROUP BY 1, 2, 3
)
SELECT *, revenue_after - revenue_before AS revenue_change FROM cells WHERE bookings_before != bookings_after OR revenue_before != revenue_after
