WITH RECURSIVE links AS (
    SELECT DISTINCT airline, origin_airport, destination_airport FROM facts
    WHERE flown AND airline IS NOT NULL AND origin_airport <> destination_airport
),
trips (airline, origin_airport, destination_airport, legs)
USING KEY (airline, origin_airport, destination_airport) AS (
    SELECT *, 1 FROM links
    UNION ALL
    SELECT DISTINCT t.airline, t.origin_airport, l.destination_airport, t.legs + 1
    FROM trips t
    JOIN links l ON l.airline = t.airline AND l.origin_airport = t.destination_airport
    ANTI JOIN recurring.trips k ON k.airline = t.airline AND k.origin_airport = t.origin_airport
        AND k.destination_airport = l.destination_airport
    WHERE t.origin_airport <> l.destination_airport
)
SELECT * FROM trips
