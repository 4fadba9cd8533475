SELECT 'airlines' AS dimension, iata_code, count(*) AS dimension_rows,
    count(DISTINCT a) AS distinct_rows,
    (SELECT count(*) FROM flights f WHERE f.airline = a.iata_code) AS flights_affected
FROM airlines a
WHERE iata_code IS NOT NULL
GROUP BY iata_code HAVING count(*) > 1
UNION ALL
SELECT 'airports', iata_code, count(*), count(DISTINCT a),
    (SELECT count(*) FROM flights WHERE a.iata_code IN (origin_airport, destination_airport))
FROM airports a
WHERE iata_code IS NOT NULL
GROUP BY iata_code HAVING count(*) > 1
