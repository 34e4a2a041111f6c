SELECT msg_id, origin, dest, flight_date, dep_time, carrier, flight_num, arr_delay FROM legs
WHERE origin = 'ORD' AND dest = 'LAX' AND flight_date = DATE '2008-03-06' AND dep_time > '1200'
