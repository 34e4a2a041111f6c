WITH rec AS (
  SELECT DISTINCT ON (source_file, line_number) source_file, line_number,
         nullif(trim(day_of_week, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS r_dow,
         nullif(trim(flight_date, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS r_date,
         nullif(trim(carrier, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS carrier,
         nullif(trim(flight_num, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS r_num,
         nullif(trim(dest, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS dest,
         nullif(trim(origin, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS origin,
         nullif(trim(dep_time, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS dep_time,
         nullif(trim(dep_delay, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS r_dep,
         nullif(trim(arr_delay, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS r_arr
  FROM ontime_raw
),
typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(r_dow, '[+-]?[0-9]+') THEN TRY_CAST(r_dow AS INTEGER) END AS day_of_week,
         CASE WHEN regexp_full_match(r_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(r_date AS DATE) END AS flight_date,
         CASE WHEN regexp_full_match(r_num, '[+-]?[0-9]+') THEN TRY_CAST(r_num AS INTEGER) END AS flight_num,
         CASE WHEN regexp_full_match(r_dep, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r_dep AS DOUBLE) END AS dep_delay,
         CASE WHEN regexp_full_match(r_arr, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r_arr AS DOUBLE) END AS arr_delay
  FROM rec
)
SELECT source_file, line_number, day_of_week, flight_date, carrier, flight_num, dest, origin, dep_time, dep_delay, arr_delay
FROM typed
WHERE coalesce(r_date, '') <> 'FlightDate'
  AND NOT ((r_dow IS NOT NULL AND day_of_week IS NULL) OR (r_date IS NOT NULL AND flight_date IS NULL)
        OR (r_num IS NOT NULL AND flight_num IS NULL) OR (r_dep IS NOT NULL AND dep_delay IS NULL)
        OR (r_arr IS NOT NULL AND arr_delay IS NULL))
