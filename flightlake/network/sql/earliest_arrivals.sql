WITH RECURSIVE busiest AS (
    SELECT origin_airport FROM flights WHERE origin_airport IS NOT NULL
    GROUP BY origin_airport ORDER BY count(*) DESC, origin_airport LIMIT 1
),
usable AS (
    SELECT flight_date, origin_airport, destination_airport,
        clock + departure_delay AS leaves, clock + scheduled_time + arrival_delay AS lands
    FROM facts
    WHERE flown AND flight_date IS NOT NULL AND destination_airport IS NOT NULL AND lands > leaves
),
landings AS (
    SELECT flight_date, destination_airport AS airport_code, lands
    FROM usable WHERE origin_airport = (FROM busiest)
    UNION
    SELECT u.flight_date, u.destination_airport, u.lands
    FROM landings l JOIN usable u ON u.flight_date = l.flight_date
        AND u.origin_airport = l.airport_code AND u.leaves >= l.lands + 30
)
SELECT flight_date, airport_code, min(lands) AS arrival_minute
FROM landings
WHERE airport_code <> (FROM busiest)
GROUP BY flight_date, airport_code
