SELECT CAST(row_number() OVER (ORDER BY mean_delay, day_of_week) AS INTEGER) AS rank, day_of_week, mean_delay, flights
FROM (
  SELECT day_of_week, avg(arr_delay) AS mean_delay, count(*) AS flights FROM flights
  WHERE day_of_week IS NOT NULL AND arr_delay IS NOT NULL GROUP BY day_of_week
)
