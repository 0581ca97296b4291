-- Extract lines per UTC hour of receipt and platform, re-sent lines counted once.
WITH l AS (SELECT DISTINCT ON (source_file, line_no) * FROM booking_extract)
SELECT date_trunc('hour', timezone('UTC', received_at)) AS window_start, trim(booking_platform) AS booking_platform,
       count(*) AS lines, count(*) FILTER (WHERE lower(booking_status) LIKE '%cancel%') AS cancelled_lines
FROM l GROUP BY ALL
