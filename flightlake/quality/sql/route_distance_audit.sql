WITH points AS (
    SELECT iata_code, [
        cos(radians(latitude)) * cos(radians(longitude)),
        cos(radians(latitude)) * sin(radians(longitude)),
        sin(radians(latitude))
    ] AS point
    FROM airports
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY 1 = row_number() OVER (PARTITION BY iata_code ORDER BY latitude, longitude)
)
SELECT origin_airport, destination_airport, great_circle_miles, count(*) AS total_flights,
    CASE WHEN great_circle_miles IS NOT NULL THEN count(*) FILTER (
        distance IS NULL OR distance <= 0
        OR distance NOT BETWEEN 0.75 * great_circle_miles - 50 AND 1.25 * great_circle_miles + 50
    ) END AS implausible_flights
FROM (
    SELECT f.*,
        CASE WHEN o.point IS NOT NULL AND d.point IS NOT NULL
            THEN 2 * 3958.8 * asin(least(1, list_distance(o.point, d.point) / 2))
        END AS great_circle_miles
    FROM flights f
    LEFT JOIN points o ON origin_airport = o.iata_code
    LEFT JOIN points d ON destination_airport = d.iata_code
)
GROUP BY origin_airport, destination_airport, great_circle_miles
