SELECT *, rank() OVER (
    PARTITION BY origin_airport, date_trunc('month', flight_date) ORDER BY arrival_delay DESC
)::INT AS delay_rank
FROM (
    SELECT DISTINCT origin_airport, flight_date, airline, flight_number, destination_airport,
        arrival_delay
    FROM facts
    WHERE arrival_delay > 60 AND origin_airport IS NOT NULL AND flight_date IS NOT NULL
)
QUALIFY delay_rank <= 3
