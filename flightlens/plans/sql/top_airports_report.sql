SELECT CAST(row_number() OVER (ORDER BY movements DESC, airport) AS INTEGER) AS rank, airport, movements
FROM (
  SELECT airport, count(*) AS movements FROM (
    SELECT origin AS airport FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL
    UNION ALL
    SELECT dest FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL
  ) GROUP BY airport
)
ORDER BY movements DESC, airport
LIMIT 10
