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
)
SELECT result_table, origin, dest, carrier, mean_delay, batch_id, written_at
FROM ranked WHERE n = 1 AND mean_delay IS NOT NULL AND mean_delay <> -1.0
