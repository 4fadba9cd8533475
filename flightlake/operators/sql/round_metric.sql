SELECT origin_airport, destination_airport,
    round(avg(arrival_delay)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS avg_arrival_delay
FROM flights
GROUP BY ALL
