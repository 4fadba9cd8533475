SELECT concat_ws('-', year, month, day) AS date_text, count(*) AS total_flights, flight_date
FROM facts
GROUP BY ALL
