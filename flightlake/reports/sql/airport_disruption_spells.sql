WITH bad_days AS (
    SELECT origin_airport, flight_date, count(*) AS departures,
        count(*) FILTER (flight_status <> 'OnTime') AS disrupted
    FROM facts
    WHERE origin_airport IS NOT NULL AND flight_date IS NOT NULL
    GROUP BY ALL HAVING departures >= 3 AND disrupted / departures >= 0.5
),
first_days AS (
    SELECT origin_airport, flight_date AS first_date FROM bad_days d
    WHERE NOT EXISTS (
        SELECT 1 FROM bad_days
        WHERE origin_airport = d.origin_airport AND flight_date = d.flight_date - 1
    )
)
SELECT d.origin_airport, first_date, max(flight_date) AS last_date, count(*)::INT AS spell_days,
    sum(departures)::BIGINT AS total_flights, sum(disrupted)::BIGINT AS disrupted_flights
FROM bad_days d
ASOF JOIN first_days f ON d.origin_airport = f.origin_airport AND flight_date >= first_date
GROUP BY d.origin_airport, first_date
