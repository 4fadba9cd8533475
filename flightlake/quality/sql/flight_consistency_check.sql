WITH clocks AS (
    SELECT *, [
        CASE WHEN hhmm BETWEEN 0 AND 2400 AND hhmm % 100 < 60
             THEN (hhmm // 100 * 60 + hhmm % 100)::BIGINT END
        FOR hhmm IN [scheduled_departure, departure_time, scheduled_arrival, arrival_time]
    ] AS minutes
    FROM facts
),
checks AS (
    SELECT airline, unnest(map_entries(MAP {
        'weekday': isodow(flight_date) = day_of_week,
        'departure_time': (minutes[1] + departure_delay - minutes[2]) % 1440 = 0,
        'arrival_time': (minutes[3] + arrival_delay - minutes[4]) % 1440 = 0,
        'elapsed_time': elapsed_time = taxi_out::BIGINT + air_time + taxi_in,
        'arrival_delay': arrival_delay = departure_delay::BIGINT + elapsed_time - scheduled_time,
        'delay_causes': arrival_delay = air_system_delay::BIGINT + security_delay + airline_delay
            + late_aircraft_delay + weather_delay,
        'cancelled_never_arrives': CASE WHEN cancelled = 1 THEN arrival_delay IS NULL END
    }), recursive := true)
    FROM clocks
)
SELECT airline, key AS rule_name, count(value) AS checked_rows,
    count(*) FILTER (NOT value) AS failed_rows
FROM checks
GROUP BY airline, key
