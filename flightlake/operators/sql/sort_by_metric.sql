SELECT year, month, day, airline, flight_number, origin_airport, arrival_delay
FROM flights
ORDER BY arrival_delay DESC NULLS LAST
