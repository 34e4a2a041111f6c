WITH rec AS (
  SELECT DISTINCT ON (source_file, line_number) source_file, line_number,
         nullif(trim(day_of_week, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS r_dow,
         nullif(trim(flight_date, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS r_date,
         nullif(trim(flight_num, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS r_num,
         nullif(trim(dep_delay, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS r_dep,
         nullif(trim(arr_delay, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS r_arr
  FROM ontime_raw
),
checked AS (
  SELECT source_file, line_number, coalesce(r_date, '') = 'FlightDate' AS header,
         CASE
           WHEN r_dow IS NOT NULL AND (NOT regexp_full_match(r_dow, '[+-]?[0-9]+') OR TRY_CAST(r_dow AS INTEGER) IS NULL) THEN 'day_of_week'
           WHEN r_date IS NOT NULL AND (NOT regexp_full_match(r_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(r_date AS DATE) IS NULL) THEN 'flight_date'
           WHEN r_num IS NOT NULL AND (NOT regexp_full_match(r_num, '[+-]?[0-9]+') OR TRY_CAST(r_num AS INTEGER) IS NULL) THEN 'flight_num'
           WHEN r_dep IS NOT NULL AND (NOT regexp_full_match(r_dep, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') OR TRY_CAST(r_dep AS DOUBLE) IS NULL) THEN 'dep_delay'
           WHEN r_arr IS NOT NULL AND (NOT regexp_full_match(r_arr, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') OR TRY_CAST(r_arr AS DOUBLE) IS NULL) THEN 'arr_delay'
         END AS bad
  FROM rec
)
SELECT source_file, line_number,
       CASE WHEN header THEN 'header' ELSE 'bad_value' END AS reason,
       CASE WHEN header THEN NULL ELSE bad END AS field
FROM checked WHERE header OR bad IS NOT NULL
