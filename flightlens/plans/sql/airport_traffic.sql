SELECT airport, count(*) AS movements
FROM (
  SELECT origin AS airport FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL
  UNION ALL
  SELECT dest AS airport FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL
)
GROUP BY airport
