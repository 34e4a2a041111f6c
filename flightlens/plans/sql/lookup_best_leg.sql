WITH published AS (
  SELECT DISTINCT ON (msg_id) msg_id, published_at FROM flight_lines
),
candidates AS (
  SELECT l.*, p.published_at
  FROM legs l JOIN published p ON p.msg_id = l.msg_id
  WHERE l.flight_date >= DATE '2008-01-01' AND l.flight_date < DATE '2009-01-01'
    AND ((l.origin IN (SELECT origin FROM requests) AND l.dest IN (SELECT hub FROM requests) AND l.dep_time <= '1200')
      OR (l.origin IN (SELECT hub FROM requests) AND l.dest IN (SELECT dest FROM requests) AND l.dep_time >= '1200'))
),
stream_legs AS (
  SELECT origin, dest, flight_date, dep_time, carrier, flight_num, arr_delay FROM (
    SELECT *, row_number() OVER (PARTITION BY origin, dest, flight_date, dep_time, carrier, flight_num
                                 ORDER BY published_at DESC, msg_id DESC) AS n
    FROM candidates
  ) WHERE n = 1
)
SELECT origin, dest, flight_date, dep_time, carrier, flight_num, arr_delay
FROM stream_legs
WHERE origin = 'BOS' AND dest = 'ATL' AND flight_date = DATE '2008-04-03' AND dep_time <= '1200'
ORDER BY arr_delay, dep_time, carrier, flight_num
LIMIT 1
