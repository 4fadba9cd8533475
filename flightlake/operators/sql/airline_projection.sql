SELECT iata_code AS airline_code, airline AS airline_name FROM airlines
