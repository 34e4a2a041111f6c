SELECT msg_id, origin, dest, flight_date, dep_time, carrier, flight_num, arr_delay,
       origin || '=>' || dest AS route,
       carrier || ' ' || CAST(flight_num AS VARCHAR) AS flight,
       strftime(flight_date, '%Y-%m-%d') || ' ' || dep_time AS departure
FROM legs
