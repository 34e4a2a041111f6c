SELECT origin, dest, rank, carrier, mean_delay FROM (
  SELECT f.origin, f.dest, f.carrier, avg(f.arr_delay) AS mean_delay,
         CAST(row_number() OVER (PARTITION BY f.origin, f.dest ORDER BY avg(f.arr_delay), f.carrier) AS INTEGER) AS rank
  FROM flights f
  WHERE f.carrier IS NOT NULL AND f.arr_delay IS NOT NULL
    AND EXISTS (SELECT 1 FROM watched w WHERE w.list_name = 'batch_routes' AND w.origin = f.origin AND w.dest = f.dest)
  GROUP BY f.origin, f.dest, f.carrier
) WHERE rank <= 10
