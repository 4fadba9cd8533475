SELECT year, month, day, concat_ws('-', year, month, day) AS date_text, flight_date
FROM facts
WHERE month = 1
