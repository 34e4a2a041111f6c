SELECT msg_id, origin, dest, flight_date, dep_time, carrier, flight_num, arr_delay FROM legs
WHERE origin = 'CMI' AND dest = 'ORD' AND flight_date = DATE '2008-03-04' AND dep_time < '1200'
