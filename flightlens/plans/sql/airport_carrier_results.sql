SELECT origin, rank, carrier, mean_delay FROM (
  SELECT origin, carrier, avg(dep_delay) AS mean_delay,
         CAST(row_number() OVER (PARTITION BY origin ORDER BY avg(dep_delay), carrier) AS INTEGER) AS rank
  FROM flights
  WHERE origin IS NOT NULL AND carrier IS NOT NULL AND dep_delay IS NOT NULL
    AND origin IN (SELECT origin FROM watched WHERE list_name = 'batch_airports')
  GROUP BY origin, carrier
) WHERE rank <= 10
