SELECT f.*, a.airline AS airline_name
FROM flights f LEFT JOIN airlines a ON f.airline = a.iata_code
