SELECT year, month, day, airline, flight_number, origin_airport, delayed::INT AS delayed FROM facts
