WITH current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY origin, carrier ORDER BY written_at DESC, write_id DESC) AS n
    FROM result_writes WHERE result_table = 'airport_carrier'
  ) WHERE n = 1 AND mean_delay IS NOT NULL AND mean_delay <> -1.0
)
SELECT CAST(row_number() OVER (ORDER BY carrier) AS INTEGER) AS rank, origin, carrier, mean_delay
FROM current WHERE origin = 'JFK'
