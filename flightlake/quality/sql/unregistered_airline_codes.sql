SELECT airline FROM flights WHERE month = 1
EXCEPT
SELECT iata_code FROM airlines
