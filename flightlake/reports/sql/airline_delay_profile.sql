SELECT airline_name, total_flights, total_cancelled, cancellation_rate, avg_arrival_delay,
    avg_departure_delay, row_rank
FROM airlines_by_delay
