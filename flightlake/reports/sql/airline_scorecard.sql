SELECT * FROM airlines_by_delay
