SELECT airport_code, direction,
    (SELECT min(airport) FROM airports WHERE iata_code = airport_code) AS airport_name,
    count(*) AS total_flights,
    sum(cancelled)::BIGINT AS total_cancelled,
    count(*) FILTER (delayed) AS total_delayed_flights,
    avg(delay) AS avg_delay
FROM (
    SELECT origin_airport AS airport_code, 'departure' AS direction, departure_delay AS delay,
        cancelled, delayed
    FROM facts
    UNION ALL
    SELECT destination_airport, 'arrival', arrival_delay, cancelled, delayed FROM facts
)
GROUP BY airport_code, direction
