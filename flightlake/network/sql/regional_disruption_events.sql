WITH RECURSIVE points AS (
    SELECT iata_code AS code, [
        cos(radians(latitude)) * cos(radians(longitude)),
        cos(radians(latitude)) * sin(radians(longitude)),
        sin(radians(latitude))
    ] AS point
    FROM airports
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY 1 = row_number() OVER (PARTITION BY iata_code ORDER BY latitude, longitude)
),
bad_days AS (
    SELECT *, row_number() OVER (ORDER BY flight_date, code) AS id
    FROM (
        SELECT origin_airport AS code, flight_date, count(*) AS departures,
            count(*) FILTER (flight_status <> 'OnTime') AS disrupted
        FROM facts
        WHERE origin_airport IS NOT NULL AND flight_date IS NOT NULL
        GROUP BY ALL HAVING departures >= 3 AND disrupted / departures >= 0.5
    )
    LEFT JOIN points USING (code)
),
links AS (
    SELECT a.id AS here, b.id AS there
    FROM bad_days a JOIN bad_days b ON abs(a.flight_date - b.flight_date) <= 1
    WHERE a.code = b.code OR list_distance(a.point, b.point) <= 2 * sin(250 / 3958.8 / 2)
),
reachable AS (
    SELECT id, id AS reached FROM bad_days
    UNION
    SELECT id, there FROM reachable JOIN links ON here = reached
)
SELECT min(flight_date) AS first_date, arg_min(code, id) AS first_airport,
    max(flight_date) AS last_date, count(DISTINCT code) AS airport_count, count(*) AS airport_days,
    sum(departures)::BIGINT AS total_flights, sum(disrupted)::BIGINT AS disrupted_flights
FROM bad_days JOIN (SELECT id, min(reached) AS event FROM reachable GROUP BY id) USING (id)
GROUP BY event
