SELECT airline_name, avg_arrival_delay, row_rank FROM airlines_by_delay WHERE row_rank <= 10
