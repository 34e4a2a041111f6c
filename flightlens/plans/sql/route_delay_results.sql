SELECT f.origin, f.dest, avg(f.arr_delay) AS mean_delay, count(*) AS flights
FROM flights f
WHERE f.arr_delay IS NOT NULL
  AND EXISTS (SELECT 1 FROM watched w WHERE w.list_name = 'batch_routes' AND w.origin = f.origin AND w.dest = f.dest)
GROUP BY f.origin, f.dest
