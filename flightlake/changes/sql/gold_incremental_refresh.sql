SELECT CASE WHEN year BETWEEN 1 AND 9999 THEN try(make_date(year, month, day)) END AS flight_date,
    count(*) AS total_flights,
    sum(cancelled)::BIGINT AS total_cancelled,
    round(avg(departure_delay)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS avg_departure_delay
FROM merged_flights
GROUP BY flight_date
