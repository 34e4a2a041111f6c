SELECT question, msg_id, missing FROM (
  SELECT 'airport_traffic' AS question, msg_id,
         CASE WHEN origin IS NULL THEN 'origin' WHEN dest IS NULL THEN 'dest' END AS missing FROM flights
  UNION ALL SELECT 'carrier_delay', msg_id,
         CASE WHEN carrier IS NULL THEN 'carrier' WHEN arr_delay IS NULL THEN 'arr_delay' END FROM flights
  UNION ALL SELECT 'weekday_delay', msg_id,
         CASE WHEN day_of_week IS NULL THEN 'day_of_week' WHEN arr_delay IS NULL THEN 'arr_delay' END FROM flights
  UNION ALL SELECT 'airport_carrier', msg_id,
         CASE WHEN origin IS NULL THEN 'origin' WHEN carrier IS NULL THEN 'carrier' WHEN dep_delay IS NULL THEN 'dep_delay' END FROM flights
  UNION ALL SELECT 'airport_dest', msg_id,
         CASE WHEN origin IS NULL THEN 'origin' WHEN dest IS NULL THEN 'dest' WHEN dep_delay IS NULL THEN 'dep_delay' END FROM flights
  UNION ALL SELECT 'route_carrier', msg_id,
         CASE WHEN origin IS NULL THEN 'origin' WHEN dest IS NULL THEN 'dest' WHEN carrier IS NULL THEN 'carrier'
              WHEN arr_delay IS NULL THEN 'arr_delay' END FROM flights
  UNION ALL SELECT 'route_delay', msg_id,
         CASE WHEN origin IS NULL THEN 'origin' WHEN dest IS NULL THEN 'dest' WHEN arr_delay IS NULL THEN 'arr_delay' END FROM flights
  UNION ALL SELECT 'trip_legs', msg_id,
         CASE WHEN origin IS NULL THEN 'origin' WHEN dest IS NULL THEN 'dest' WHEN flight_date IS NULL THEN 'flight_date'
              WHEN dep_time IS NULL THEN 'dep_time' WHEN carrier IS NULL THEN 'carrier' WHEN flight_num IS NULL THEN 'flight_num'
              WHEN arr_delay IS NULL THEN 'arr_delay' END FROM flights
) WHERE missing IS NOT NULL
