SELECT origin, dest, rank, carrier, mean_delay FROM (
  SELECT origin, dest, carrier, avg(arr_delay) AS mean_delay,
         CAST(row_number() OVER (PARTITION BY origin, dest ORDER BY avg(arr_delay), carrier) AS INTEGER) AS rank
  FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL AND carrier IS NOT NULL AND arr_delay IS NOT NULL
  GROUP BY origin, dest, carrier
) WHERE rank <= 10
