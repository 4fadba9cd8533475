SELECT * FROM marked_flights
