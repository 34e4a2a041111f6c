SELECT origin, dest, flight_date, half, dep_time, carrier, flight_num, arr_delay FROM (
  SELECT *, row_number() OVER (PARTITION BY origin, dest, flight_date, half
                               ORDER BY arr_delay, dep_time, carrier, flight_num) AS n
  FROM (
    SELECT *, CASE WHEN dep_time < '1200' THEN 'morning' ELSE 'afternoon' END AS half
    FROM legs WHERE dep_time <> '1200'
  )
) WHERE n = 1
