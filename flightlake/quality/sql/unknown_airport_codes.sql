SELECT airport_code,
    count(*) FILTER (is_origin) AS as_origin,
    count(*) FILTER (NOT is_origin) AS as_destination,
    min(flight_date) AS first_date,
    max(flight_date) AS last_date
FROM (
    SELECT origin_airport AS airport_code, true AS is_origin, flight_date FROM facts
    UNION ALL
    SELECT destination_airport, false, flight_date FROM facts
)
WHERE NOT EXISTS (SELECT 1 FROM airports WHERE iata_code = airport_code)
GROUP BY airport_code
