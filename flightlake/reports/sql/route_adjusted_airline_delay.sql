SELECT airline, count(*) AS compared_flights, avg(arrival_delay) AS avg_arrival_delay,
    avg(peer_delay) AS peer_arrival_delay
FROM (
    SELECT airline, arrival_delay, (
        SELECT avg(p.arrival_delay) FROM flights p
        WHERE p.airline <> f.airline AND p.year = f.year AND p.month = f.month
          AND p.origin_airport = f.origin_airport AND p.destination_airport = f.destination_airport
    ) AS peer_delay
    FROM flights f
)
WHERE arrival_delay IS NOT NULL AND peer_delay IS NOT NULL
GROUP BY airline
