WITH RECURSIVE ends AS (
    SELECT DISTINCT flight_date, flown,
        unnest([origin_airport, destination_airport]) AS here,
        unnest([destination_airport, origin_airport]) AS there
    FROM facts
    WHERE flight_date IS NOT NULL AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL
),
reachable AS (
    SELECT flight_date, here AS airport_code, here AS reached FROM ends
    UNION
    SELECT r.flight_date, airport_code, there
    FROM reachable r JOIN ends e ON e.flight_date = r.flight_date AND here = reached AND flown
)
SELECT flight_date, airport_code, min(reached) AS component, count(*)::INT AS component_size
FROM reachable
GROUP BY flight_date, airport_code
