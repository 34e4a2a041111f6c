SELECT origin || '_' || dest AS route_key, avg(arr_delay) AS mean_delay
FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY origin, dest
