WITH q(question, ord) AS (
  VALUES ('airport_traffic', 1), ('carrier_delay', 2), ('weekday_delay', 3), ('airport_carrier', 4),
         ('airport_dest', 5), ('route_carrier', 6), ('route_delay', 7), ('trip_legs', 8)
),
flagged AS (
  SELECT reason,
         origin IS NULL OR dest IS NULL AS s1,
         carrier IS NULL OR arr_delay IS NULL AS s2,
         day_of_week IS NULL OR arr_delay IS NULL AS s3,
         origin IS NULL OR carrier IS NULL OR dep_delay IS NULL AS s4,
         origin IS NULL OR dest IS NULL OR dep_delay IS NULL AS s5,
         origin IS NULL OR dest IS NULL OR carrier IS NULL OR arr_delay IS NULL AS s6,
         origin IS NULL OR dest IS NULL OR arr_delay IS NULL AS s7,
         origin IS NULL OR dest IS NULL OR flight_date IS NULL OR dep_time IS NULL OR carrier IS NULL
           OR flight_num IS NULL OR arr_delay IS NULL AS s8
  FROM outcomes
),
totals AS (
  SELECT count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
         count(*) FILTER (WHERE reason IS NULL) AS accepted,
         count(*) FILTER (WHERE reason IS NULL AND s1) AS k1, count(*) FILTER (WHERE reason IS NULL AND s2) AS k2,
         count(*) FILTER (WHERE reason IS NULL AND s3) AS k3, count(*) FILTER (WHERE reason IS NULL AND s4) AS k4,
         count(*) FILTER (WHERE reason IS NULL AND s5) AS k5, count(*) FILTER (WHERE reason IS NULL AND s6) AS k6,
         count(*) FILTER (WHERE reason IS NULL AND s7) AS k7, count(*) FILTER (WHERE reason IS NULL AND s8) AS k8
  FROM flagged
)
SELECT question, rejected,
       [k1, k2, k3, k4, k5, k6, k7, k8][ord] AS skipped,
       accepted - [k1, k2, k3, k4, k5, k6, k7, k8][ord] AS kept
FROM q, totals
