SELECT day_of_week, flight_date, carrier, flight_num, dest, origin, dep_time, dep_delay, arr_delay FROM flights
