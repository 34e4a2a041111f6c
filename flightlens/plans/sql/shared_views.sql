-- Shared views for the reference queries: messages parsed into flights by
-- the documented rules, complete trip legs and cleaned trip requests.
WITH
msg AS (
  SELECT DISTINCT ON (msg_id) msg_id, value FROM flight_lines
),
msg_text AS (
  SELECT msg_id, value,
         trim(value, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t
  FROM msg
),
msg_parts AS (
  SELECT msg_id, value, t,
         CASE WHEN t IS NOT NULL AND length(t) >= 2 THEN string_split(substr(t, 2, length(t) - 2), ',') END AS p
  FROM msg_text
),
msg_raw AS (
  SELECT msg_id, value, t, p,
         nullif(p[1], '') AS r_dow, nullif(p[2], '') AS r_date, nullif(p[3], '') AS r_carrier,
         nullif(p[4], '') AS r_num, nullif(p[5], '') AS r_dest, nullif(p[6], '') AS r_origin,
         nullif(p[7], '') AS r_time, nullif(p[8], '') AS r_dep, nullif(p[9], '') AS r_arr
  FROM msg_parts
),
msg_typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(r_dow, '[+-]?[0-9]+') THEN TRY_CAST(r_dow AS INTEGER) END AS day_of_week,
         CASE WHEN regexp_full_match(r_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(r_date AS DATE) END AS flight_date,
         r_carrier AS carrier,
         CASE WHEN regexp_full_match(r_num, '[+-]?[0-9]+') THEN TRY_CAST(r_num AS INTEGER) END AS flight_num,
         r_dest AS dest, r_origin AS origin, r_time AS dep_time,
         CASE WHEN regexp_full_match(r_dep, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r_dep AS DOUBLE) END AS dep_delay,
         CASE WHEN regexp_full_match(r_arr, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r_arr AS DOUBLE) END AS arr_delay
  FROM msg_raw
),
outcomes AS (
  SELECT msg_id, value,
         CASE
           WHEN value IS NULL OR t = '' THEN 'empty'
           WHEN NOT (t LIKE '(%' AND t LIKE '%)' AND len(p) = 9) THEN 'shape'
           WHEN (r_dow IS NOT NULL AND day_of_week IS NULL) OR (r_date IS NOT NULL AND flight_date IS NULL)
             OR (r_num IS NOT NULL AND flight_num IS NULL) OR (r_dep IS NOT NULL AND dep_delay IS NULL)
             OR (r_arr IS NOT NULL AND arr_delay IS NULL) THEN 'bad_value'
         END AS reason,
         day_of_week, flight_date, carrier, flight_num, dest, origin, dep_time, dep_delay, arr_delay
  FROM msg_typed
),
flights AS (
  SELECT msg_id, day_of_week, flight_date, carrier, flight_num, dest, origin, dep_time, dep_delay, arr_delay
  FROM outcomes WHERE reason IS NULL
),
legs AS (
  SELECT msg_id, origin, dest, flight_date, dep_time, carrier, flight_num, arr_delay
  FROM flights
  WHERE origin IS NOT NULL AND dest IS NOT NULL AND flight_date IS NOT NULL AND dep_time IS NOT NULL
    AND carrier IS NOT NULL AND flight_num IS NOT NULL AND arr_delay IS NOT NULL
),
requests AS (
  SELECT request_id,
         upper(trim(origin, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS origin,
         upper(trim(hub, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS hub,
         upper(trim(dest, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS dest,
         first_date,
         coalesce(second_date, first_date + INTERVAL 2 DAY)::DATE AS second_date
  FROM trip_requests
),
watched AS (
  SELECT DISTINCT list_name,
         upper(trim(origin, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS origin,
         upper(trim(dest, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS dest
  FROM watchlists
)
