SELECT request_id, first_carrier, first_flight_num, first_dep_time, first_delay,
       second_carrier, second_flight_num, second_dep_time, second_delay, total_delay
FROM (
  SELECT r.request_id,
         a.carrier AS first_carrier, a.flight_num AS first_flight_num, a.dep_time AS first_dep_time, a.arr_delay AS first_delay,
         b.carrier AS second_carrier, b.flight_num AS second_flight_num, b.dep_time AS second_dep_time, b.arr_delay AS second_delay,
         a.arr_delay + b.arr_delay AS total_delay,
         row_number() OVER (PARTITION BY r.request_id ORDER BY a.arr_delay + b.arr_delay,
                            a.arr_delay, a.dep_time, a.carrier, a.flight_num,
                            b.arr_delay, b.dep_time, b.carrier, b.flight_num) AS n
  FROM requests r
  JOIN legs a ON a.origin = r.origin AND a.dest = r.hub AND a.flight_date = r.first_date AND a.dep_time < '1200'
  JOIN legs b ON b.origin = r.hub AND b.dest = r.dest AND b.flight_date = r.second_date AND b.dep_time > '1200'
) WHERE n = 1
