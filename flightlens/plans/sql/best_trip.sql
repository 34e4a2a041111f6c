SELECT a.origin || '=>' || a.dest AS first_route,
       a.carrier || ' ' || CAST(a.flight_num AS VARCHAR) AS first_flight,
       strftime(a.flight_date, '%Y-%m-%d') || ' ' || a.dep_time AS first_departure,
       b.origin || '=>' || b.dest AS second_route,
       b.carrier || ' ' || CAST(b.flight_num AS VARCHAR) AS second_flight,
       strftime(b.flight_date, '%Y-%m-%d') || ' ' || b.dep_time AS second_departure,
       a.arr_delay + b.arr_delay AS total_delay
FROM legs a JOIN legs b ON a.dest = b.origin
WHERE a.origin = 'CMI' AND a.dest = 'ORD' AND a.flight_date = DATE '2008-03-04' AND a.dep_time < '1200'
  AND b.dest = 'LAX' AND b.flight_date = DATE '2008-03-06' AND b.dep_time > '1200'
ORDER BY total_delay, a.dep_time, a.carrier, a.flight_num, b.dep_time, b.carrier, b.flight_num
LIMIT 1
