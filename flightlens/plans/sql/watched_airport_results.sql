WITH keyed AS (
  SELECT result_table, origin,
         CASE WHEN result_table = 'airport_dest' THEN dest END AS dest,
         CASE WHEN result_table = 'airport_carrier' THEN carrier END AS carrier,
         mean_delay, written_at, write_id
  FROM result_writes WHERE result_table IN ('airport_carrier', 'airport_dest')
),
current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY result_table, origin, dest, carrier ORDER BY written_at DESC, write_id DESC) AS n
    FROM keyed
  ) WHERE n = 1 AND mean_delay IS NOT NULL AND mean_delay <> -1.0
)
SELECT result_table, origin, dest, carrier, mean_delay FROM current
WHERE origin IN (SELECT origin FROM watched WHERE list_name = 'stream_airports')
