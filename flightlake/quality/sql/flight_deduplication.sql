SELECT * FROM distinct_flights
