SELECT f.day_of_week, f.flight_date, f.carrier, f.flight_num, f.dest, f.origin, f.dep_time, f.dep_delay, f.arr_delay,
       count(*) AS messages, min(f.msg_id) AS first_msg_id, max(f.msg_id) AS last_msg_id,
       min(p.published_at) AS first_published_at, max(p.published_at) AS last_published_at
FROM flights f
JOIN (SELECT DISTINCT ON (msg_id) msg_id, published_at FROM flight_lines) p ON p.msg_id = f.msg_id
GROUP BY ALL
HAVING count(*) > 1
