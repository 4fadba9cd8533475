SELECT * FROM flights f
WHERE month = 1 AND NOT EXISTS (SELECT 1 FROM airlines WHERE iata_code = f.airline)
