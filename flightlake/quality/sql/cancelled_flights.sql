SELECT flight_number, departure_time, departure_delay, arrival_delay
FROM flights
WHERE month = 1 AND cancelled = 1
