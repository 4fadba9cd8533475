SELECT year, month, day, airline, flight_number, origin_airport,
    concat_ws('-', year, month, day) AS date_text
FROM flights
