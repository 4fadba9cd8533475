SELECT f.*, airport AS origin_airport_name, city AS origin_city, state AS origin_state
FROM flights f LEFT JOIN airports ON origin_airport = iata_code
