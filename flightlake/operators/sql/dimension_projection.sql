SELECT 'airlines' AS dimension, iata_code AS lookup_code, airline AS airline_name FROM airlines
UNION ALL BY NAME
SELECT 'airports' AS dimension, iata_code AS lookup_code, airport AS origin_airport_name,
    city AS origin_city, state AS origin_state
FROM airports
