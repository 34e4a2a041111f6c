SELECT carrier, avg(arr_delay) AS mean_delay, count(*) AS flights
FROM flights WHERE carrier IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY carrier
