SELECT f.*, airport AS dest_airport_name, city AS dest_city, state AS dest_state
FROM flights f LEFT JOIN airports ON destination_airport = iata_code
