WITH listed AS (SELECT DISTINCT iata_code FROM airports WHERE iata_code IS NOT NULL),
unlisted AS (
    SELECT origin_airport AS raw_code, count(*) AS total_flights
    FROM flights
    WHERE origin_airport IS NOT NULL AND origin_airport NOT IN (SELECT iata_code FROM listed)
    GROUP BY ALL
),
services AS (
    SELECT DISTINCT origin_airport AS code, airline, flight_number, scheduled_departure FROM flights
),
best_match AS (
    SELECT a.code AS raw_code, b.code AS scheduled_code
    FROM services a JOIN services b USING (airline, flight_number, scheduled_departure)
    WHERE b.code IN (SELECT iata_code FROM listed)
    GROUP BY a.code, b.code
    QUALIFY 1 = row_number() OVER (PARTITION BY a.code ORDER BY count(*) DESC, b.code)
)
SELECT raw_code, coalesce(iata_code, scheduled_code) AS repaired_code,
    CASE WHEN iata_code IS NOT NULL THEN 'spelling'
         WHEN scheduled_code IS NOT NULL THEN 'schedule' ELSE 'none' END AS method,
    total_flights
FROM unlisted
LEFT JOIN listed ON iata_code = upper(trim(raw_code, ' '))
LEFT JOIN best_match USING (raw_code)
