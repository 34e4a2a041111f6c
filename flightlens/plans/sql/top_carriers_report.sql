SELECT CAST(row_number() OVER (ORDER BY mean_delay, carrier) AS INTEGER) AS rank, carrier, mean_delay
FROM (
  SELECT carrier, avg(arr_delay) AS mean_delay FROM flights
  WHERE carrier IS NOT NULL AND arr_delay IS NOT NULL GROUP BY carrier
)
ORDER BY mean_delay, carrier
LIMIT 10
