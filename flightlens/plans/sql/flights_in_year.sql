SELECT * FROM flights WHERE flight_date >= DATE '2008-01-01' AND flight_date <= DATE '2008-12-31'
