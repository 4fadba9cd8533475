SELECT * EXCLUDE (delays),
    delays[(len(delays) + 1) // 2] AS median_delay,
    delays[(9 * len(delays) + 9) // 10] AS p90_delay
FROM (
    SELECT origin_airport, destination_airport, count(*) AS total_flights,
        count(DISTINCT airline) AS carriers,
        count(*) FILTER (flight_status = 'Cancelled') AS cancelled_flights,
        count(*) FILTER (flight_status = 'Diverted') AS diverted_flights,
        count(*) FILTER (flight_status = 'Delayed') AS delayed_flights,
        count(*) FILTER (flight_status = 'OnTime') AS on_time_flights,
        count(*) FILTER (is_long_delay) AS long_delays,
        list(arrival_delay ORDER BY arrival_delay) FILTER (arrival_delay IS NOT NULL) AS delays
    FROM facts
    GROUP BY origin_airport, destination_airport
)
