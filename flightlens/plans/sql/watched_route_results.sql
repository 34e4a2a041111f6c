WITH keyed AS (
  SELECT result_table, origin, dest,
         CASE WHEN result_table = 'route_carrier' THEN carrier END AS carrier,
         mean_delay, written_at, write_id
  FROM result_writes WHERE result_table IN ('route_carrier', 'route_delay')
),
current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY result_table, origin, dest, carrier ORDER BY written_at DESC, write_id DESC) AS n
    FROM keyed
  ) WHERE n = 1 AND mean_delay IS NOT NULL AND mean_delay <> -1.0
)
SELECT result_table, origin, dest, carrier, mean_delay FROM current c
WHERE EXISTS (SELECT 1 FROM watched w WHERE w.list_name = 'stream_routes' AND w.origin = c.origin AND w.dest = c.dest)
