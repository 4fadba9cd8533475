SELECT origin_airport, nearby_departures, count(*) AS total_flights,
    avg(departure_delay) AS avg_departure_delay, avg(taxi_out) AS avg_taxi_out
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY origin_airport ORDER BY planned_minute
        RANGE BETWEEN 30 PRECEDING AND 30 FOLLOWING
    ) - 1 AS nearby_departures
    FROM facts
    WHERE origin_airport IS NOT NULL AND planned IS NOT NULL
)
GROUP BY origin_airport, nearby_departures
