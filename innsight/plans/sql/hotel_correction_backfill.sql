-- Every booking row once, with its hotel's attributes by majority, each city and category in its usual spelling.
WITH t AS (
    SELECT property_id, nullif(trim(property_name), '') AS property_name, nullif(trim(category), '') AS category, nullif(trim(city), '') AS city FROM dim_hotels
),
cities AS (SELECT lower(city) AS l, first(city ORDER BY n DESC, city) AS v FROM (SELECT city, count(*) AS n FROM t WHERE city IS NOT NULL GROUP BY 1) GROUP BY 1),
categories AS (SELECT lower(category) AS l, first(category ORDER BY n DESC, category) AS v FROM (SELECT category, count(*) AS n FROM t WHERE category IS NOT NULL GROUP BY 1) GROUP BY 1),
u AS (
    SELECT property_id, property_name, categories.v AS category, cities.v AS city
    FROM t LEFT JOIN cities ON lower(t.city) = cities.l LEFT JOIN categories ON lower(t.category) = categories.l
),
votes AS (
    SELECT property_id, a, v, count(*) AS n
    FROM (SELECT property_id, 'name' AS a, property_name AS v FROM u UNION ALL SELECT property_id, 'category', category FROM u UNION ALL SELECT property_id, 'city', city FROM u)
    WHERE v IS NOT NULL GROUP BY ALL
),
h AS (
    SELECT property_id, first(v ORDER BY n DESC, v) FILTER (WHERE a = 'name') AS property_name,
           first(v ORDER BY n DESC, v) FILTER (WHERE a = 'category') AS category, first(v ORDER BY n DESC, v) FILTER (WHERE a = 'city') AS city
    FROM votes GROUP BY 1
)
SELECT b.*, h.property_name, h.category, h.city, rtrim(r.room_class) AS room_class, rtrim(d.mmm_yy) AS mmm_yy, rtrim(d.week_no) AS week_no, rtrim(d.day_type) AS day_type
FROM fact_bookings b LEFT JOIN h ON b.property_id = h.property_id
LEFT JOIN dim_rooms r ON rtrim(b.room_category) = rtrim(r.room_id) LEFT JOIN dim_date d ON b.check_in_date = d.date
