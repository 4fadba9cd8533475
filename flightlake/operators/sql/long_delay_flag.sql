SELECT year, month, day, airline, flight_number, origin_airport, is_long_delay FROM facts
