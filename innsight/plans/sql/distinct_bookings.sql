-- One row per distinct whole booking row.
SELECT DISTINCT * FROM fact_bookings
