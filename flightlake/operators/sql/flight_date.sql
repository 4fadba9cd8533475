SELECT year, month, day, airline, flight_number, origin_airport, flight_date FROM facts
