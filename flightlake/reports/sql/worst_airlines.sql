SELECT airline_name, total_flights, cancellation_rate, avg_arrival_delay, row_rank
FROM airlines_by_delay
WHERE row_rank <= 5
