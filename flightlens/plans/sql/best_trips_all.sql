SELECT origin, hub, dest, first_date, first_carrier, first_flight_num, first_dep_time, first_delay,
       second_carrier, second_flight_num, second_dep_time, second_delay, total_delay
FROM (
  SELECT a.origin, a.dest AS hub, b.dest, a.flight_date AS first_date,
         a.carrier AS first_carrier, a.flight_num AS first_flight_num, a.dep_time AS first_dep_time, a.arr_delay AS first_delay,
         b.carrier AS second_carrier, b.flight_num AS second_flight_num, b.dep_time AS second_dep_time, b.arr_delay AS second_delay,
         a.arr_delay + b.arr_delay AS total_delay,
         row_number() OVER (PARTITION BY a.origin, a.dest, b.dest, a.flight_date
                            ORDER BY a.arr_delay + b.arr_delay, a.arr_delay, a.dep_time, a.carrier, a.flight_num,
                                     b.arr_delay, b.dep_time, b.carrier, b.flight_num) AS n
  FROM legs a JOIN legs b
    ON b.origin = a.dest AND b.flight_date = CAST(a.flight_date + INTERVAL 2 DAY AS DATE)
  WHERE a.dep_time < '1200' AND b.dep_time > '1200'
) WHERE n = 1
