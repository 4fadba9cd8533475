SELECT flight_date, airline_name, origin_city, flight_status FROM silver
