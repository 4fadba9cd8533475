SELECT * EXCLUDE (flight_date, flight_status, is_long_delay) FROM enriched
