WITH keyed AS (
  SELECT result_table, origin,
         CASE WHEN result_table IN ('airport_dest', 'route_carrier', 'route_delay') THEN dest END AS dest,
         CASE WHEN result_table IN ('airport_carrier', 'route_carrier') THEN carrier END AS carrier,
         mean_delay, batch_id, written_at, write_id
  FROM result_writes
  WHERE result_table IN ('airport_carrier', 'airport_dest', 'route_carrier', 'route_delay')
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY result_table, origin, dest, carrier ORDER BY written_at DESC, write_id DESC) AS n
  FROM keyed
),
stored AS (
  SELECT result_table, origin, dest, carrier, mean_delay, batch_id, written_at
  FROM ranked WHERE n = 1 AND mean_delay IS NOT NULL AND mean_delay <> -1.0
),
computed AS (
  SELECT 'airport_carrier' AS result_table, origin, NULL AS dest, carrier, avg(dep_delay) AS mean_delay, count(*) AS flights
  FROM flights WHERE origin IS NOT NULL AND carrier IS NOT NULL AND dep_delay IS NOT NULL GROUP BY origin, carrier
  UNION ALL
  SELECT 'airport_dest', origin, dest, NULL, avg(dep_delay), count(*)
  FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL AND dep_delay IS NOT NULL GROUP BY origin, dest
  UNION ALL
  SELECT 'route_carrier', origin, dest, carrier, avg(arr_delay), count(*)
  FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL AND carrier IS NOT NULL AND arr_delay IS NOT NULL
  GROUP BY origin, dest, carrier
  UNION ALL
  SELECT 'route_delay', origin, dest, NULL, avg(arr_delay), count(*)
  FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL AND arr_delay IS NOT NULL GROUP BY origin, dest
)
SELECT coalesce(s.result_table, c.result_table) AS result_table, coalesce(s.origin, c.origin) AS origin,
       coalesce(s.dest, c.dest) AS dest, coalesce(s.carrier, c.carrier) AS carrier,
       CASE WHEN c.flights IS NULL THEN 'stored' WHEN s.result_table IS NULL THEN 'computed' ELSE 'both' END AS found,
       s.mean_delay AS stored_delay, c.mean_delay AS computed_delay, c.flights
FROM stored s FULL JOIN computed c
  ON s.result_table = c.result_table AND s.origin = c.origin
  AND coalesce(s.dest, '') = coalesce(c.dest, '') AND coalesce(s.carrier, '') = coalesce(c.carrier, '')
